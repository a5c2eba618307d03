SELECT DISTINCT order_customer_id AS customer_id, order_item_product_id AS product_id
FROM db_order_items JOIN db_orders ON order_id = order_item_order_id
WHERE order_customer_id IS NOT NULL AND order_item_product_id IS NOT NULL
