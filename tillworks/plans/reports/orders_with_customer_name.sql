SELECT order_id, order_customer_id AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN '没有数据' ELSE customer_fname END AS customer_name
FROM db_orders LEFT JOIN db_customers c ON c.customer_id = order_customer_id
