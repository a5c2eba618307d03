SELECT order_item_id, order_item_order_id AS order_id, order_item_product_id AS product_id,
       order_item_quantity AS quantity, order_item_subtotal AS subtotal,
       o.order_id IS NOT NULL AS order_found, order_customer_id AS customer_id
FROM db_order_items LEFT JOIN db_orders o ON o.order_id = order_item_order_id
