SELECT order_customer_id AS customer_id, department_id,
       coalesce(sum(order_item_subtotal), 0)::DECIMAL(28, 2) AS total_spend,
       count(DISTINCT category_id) AS category_num,
       count(DISTINCT order_item_product_id) AS product_num
FROM db_order_items
JOIN db_orders ON order_id = order_item_order_id
LEFT JOIN db_products ON product_id = order_item_product_id
LEFT JOIN db_categories ON category_id = product_category_id
LEFT JOIN db_departments ON department_id = category_department_id
WHERE order_customer_id IS NOT NULL
GROUP BY order_customer_id, department_id
