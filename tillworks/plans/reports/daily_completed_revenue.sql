SELECT order_date::DATE AS order_day, count(DISTINCT order_id) AS order_num,
       count(DISTINCT order_customer_id) AS customer_num,
       coalesce(sum(order_item_subtotal), 0)::DECIMAL(28, 2) AS revenue
FROM db_orders LEFT JOIN db_order_items ON order_item_order_id = order_id
WHERE order_status = 'COMPLETE'
GROUP BY order_day
