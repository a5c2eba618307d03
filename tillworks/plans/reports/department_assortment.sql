SELECT department_id, department_name,
       count(DISTINCT category_id) AS category_num,
       count(DISTINCT category_id) FILTER (WHERE order_item_id IS NOT NULL) AS sold_category_num,
       count(DISTINCT product_id) AS product_num,
       count(DISTINCT order_item_product_id) AS sold_product_num
FROM db_departments
LEFT JOIN db_categories ON category_department_id = department_id
LEFT JOIN db_products ON product_category_id = category_id
LEFT JOIN db_order_items ON order_item_product_id = product_id
GROUP BY department_id, department_name
