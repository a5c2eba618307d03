SELECT string_split(value, '|')[3] AS customer_id, count(*) AS order_num
FROM order_files
GROUP BY customer_id
