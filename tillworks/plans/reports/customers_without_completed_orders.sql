SELECT customer_id, customer_fname, count(order_id) AS order_num, max(order_date) AS last_order_date
FROM db_customers LEFT JOIN db_orders ON order_customer_id = customer_id
GROUP BY customer_id, customer_fname
HAVING count(*) FILTER (WHERE order_status = 'COMPLETE') = 0
