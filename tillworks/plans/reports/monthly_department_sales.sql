SELECT strftime(order_date, '%Y-%m') AS order_month, department_id, count(*) AS item_num,
       coalesce(sum(order_item_subtotal), 0)::DECIMAL(28, 2) AS total_sales
FROM db_order_items
LEFT JOIN db_orders ON order_id = order_item_order_id
LEFT JOIN db_products ON product_id = order_item_product_id
LEFT JOIN db_categories ON category_id = product_category_id
LEFT JOIN db_departments ON department_id = category_department_id
GROUP BY order_month, department_id
