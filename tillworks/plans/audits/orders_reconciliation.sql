WITH latest AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(f[2], '^[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP) AS order_date,
           TRY_CAST(regexp_extract(f[3], '^-?[0-9]{1,18}$') AS BIGINT) AS order_customer_id,
           f[4] AS order_status, file_name
    FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
    WHERE len(f) >= 4 AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, value DESC) = 1
), compared AS (
    SELECT order_id, 'different' AS issue,
           l.order_date IS DISTINCT FROM d.order_date AS date_differs,
           l.order_customer_id IS DISTINCT FROM d.order_customer_id AS customer_differs,
           l.order_status IS DISTINCT FROM d.order_status AS status_differs
    FROM latest l JOIN db_orders d USING (order_id)
)
SELECT * FROM compared WHERE date_differs OR customer_differs OR status_differs
UNION ALL
SELECT order_id, 'only_in_files', NULL, NULL, NULL FROM latest ANTI JOIN db_orders USING (order_id)
UNION ALL
SELECT order_id, 'only_in_database', NULL, NULL, NULL FROM db_orders ANTI JOIN latest USING (order_id)
