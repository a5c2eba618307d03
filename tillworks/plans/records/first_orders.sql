WITH numbered AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS order_id, f, value
    FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
)
SELECT (row_number() OVER (ORDER BY order_id, value))::INTEGER AS place,
       order_id, f[2] AS order_date, f[3] AS customer_id, f[4] AS status
FROM numbered
WHERE order_id IS NOT NULL
QUALIFY place <= 10
