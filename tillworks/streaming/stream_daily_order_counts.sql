WITH lines AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(f[2], '^[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP) AS order_date,
           f[4] AS status
    FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
)
SELECT order_date::DATE AS order_day, count(DISTINCT order_id) AS order_num,
       count(DISTINCT order_id) FILTER (WHERE status = 'COMPLETE') AS completed_num
FROM lines
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY order_day
