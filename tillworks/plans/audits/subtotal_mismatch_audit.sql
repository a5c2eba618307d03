SELECT order_item_id, order_item_subtotal AS subtotal,
       (order_item_quantity * order_item_product_price::DECIMAL(28, 2))::DECIMAL(30, 2) AS expected,
       (subtotal - expected)::DECIMAL(30, 2) AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete' ELSE 'mismatch' END AS issue
FROM db_order_items
WHERE difference IS DISTINCT FROM 0
