SELECT order_id, order_customer_id AS customer_id, count(order_item_id) AS item_num,
       coalesce(sum(order_item_quantity), 0)::BIGINT AS unit_num,
       coalesce(sum(order_item_subtotal), 0)::DECIMAL(28, 2) AS order_total
FROM db_orders LEFT JOIN db_order_items ON order_item_order_id = order_id
GROUP BY order_id, order_customer_id
