SELECT f[1] AS order_id,
       strftime(
           TRY_CAST(regexp_extract(f[2], '^[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP),
           '%Y-%m-%d'
       ) AS order_day,
       f[3] AS customer_id, f[4] AS status
FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
