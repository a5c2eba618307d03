WITH latest AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(f[2], '^[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP) AS order_date,
           TRY_CAST(regexp_extract(f[3], '^-?[0-9]{1,18}$') AS BIGINT) AS order_customer_id,
           f[4] AS order_status, file_name
    FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
    WHERE len(f) >= 4 AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, value DESC) = 1
)
SELECT order_id, order_date, order_customer_id, order_status, strftime(order_date, '%Y-%m') AS order_month
FROM latest
WHERE order_month = '2025-01'
UNION ALL
SELECT order_id, order_date, order_customer_id, order_status, strftime(order_date, '%Y-%m') AS order_month
FROM db_orders
WHERE order_month IS DISTINCT FROM '2025-01'
