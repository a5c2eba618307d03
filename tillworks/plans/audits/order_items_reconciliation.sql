WITH latest AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS order_item_id,
           TRY_CAST(regexp_extract(f[2], '^-?[0-9]{1,18}$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(f[3], '^-?[0-9]{1,18}$') AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(f[4], '^-?[0-9]{1,18}$') AS BIGINT) AS quantity,
           TRY_CAST(regexp_extract(f[5], '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2)) AS subtotal,
           TRY_CAST(regexp_extract(f[6], '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2)) AS price
    FROM (SELECT *, string_split(value, '|') AS f FROM order_item_files)
    WHERE len(f) >= 6 AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY file_name DESC, value DESC) = 1
), compared AS (
    SELECT order_item_id, 'different' AS issue,
           order_id IS DISTINCT FROM order_item_order_id AS order_differs,
           product_id IS DISTINCT FROM order_item_product_id AS product_differs,
           quantity IS DISTINCT FROM order_item_quantity AS quantity_differs,
           subtotal IS DISTINCT FROM order_item_subtotal AS subtotal_differs,
           price IS DISTINCT FROM order_item_product_price AS price_differs
    FROM latest JOIN db_order_items USING (order_item_id)
)
SELECT * FROM compared
WHERE order_differs OR product_differs OR quantity_differs OR subtotal_differs OR price_differs
UNION ALL BY NAME
SELECT order_item_id, 'only_in_files' AS issue FROM latest ANTI JOIN db_order_items USING (order_item_id)
UNION ALL BY NAME
SELECT order_item_id, 'only_in_database' AS issue FROM db_order_items ANTI JOIN latest USING (order_item_id)
