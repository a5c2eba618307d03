SELECT value, count(*) AS line_num FROM order_files GROUP BY value
