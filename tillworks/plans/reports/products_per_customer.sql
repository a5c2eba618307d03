SELECT order_customer_id AS customer_id, count(DISTINCT order_item_product_id) AS product_num
FROM db_order_items JOIN db_orders ON order_id = order_item_order_id
WHERE order_customer_id IS NOT NULL AND order_item_product_id IS NOT NULL
GROUP BY order_customer_id
