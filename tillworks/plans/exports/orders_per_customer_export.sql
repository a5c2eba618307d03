SELECT order_customer_id AS customer_id, count(*) AS order_num
FROM db_orders
WHERE order_customer_id IS NOT NULL
GROUP BY order_customer_id
ORDER BY customer_id DESC
