SELECT 'order_item_order_id' AS column_name, count(*) AS row_num,
       count(*) - count(order_item_order_id) AS null_num,
       count(order_item_order_id) - count(order_id) AS orphan_num,
       count(DISTINCT order_item_order_id) - count(DISTINCT order_id) AS missing_key_num
FROM db_order_items LEFT JOIN db_orders ON order_id = order_item_order_id
UNION ALL
SELECT 'order_item_product_id' AS column_name, count(*) AS row_num,
       count(*) - count(order_item_product_id) AS null_num,
       count(order_item_product_id) - count(product_id) AS orphan_num,
       count(DISTINCT order_item_product_id) - count(DISTINCT product_id) AS missing_key_num
FROM db_order_items LEFT JOIN db_products ON product_id = order_item_product_id
UNION ALL
SELECT 'order_customer_id' AS column_name, count(*) AS row_num,
       count(*) - count(order_customer_id) AS null_num,
       count(order_customer_id) - count(customer_id) AS orphan_num,
       count(DISTINCT order_customer_id) - count(DISTINCT customer_id) AS missing_key_num
FROM db_orders LEFT JOIN db_customers ON customer_id = order_customer_id
UNION ALL
SELECT 'product_category_id' AS column_name, count(*) AS row_num,
       count(*) - count(product_category_id) AS null_num,
       count(product_category_id) - count(category_id) AS orphan_num,
       count(DISTINCT product_category_id) - count(DISTINCT category_id) AS missing_key_num
FROM db_products LEFT JOIN db_categories ON category_id = product_category_id
UNION ALL
SELECT 'category_department_id' AS column_name, count(*) AS row_num,
       count(*) - count(category_department_id) AS null_num,
       count(category_department_id) - count(department_id) AS orphan_num,
       count(DISTINCT category_department_id) - count(DISTINCT department_id) AS missing_key_num
FROM db_categories LEFT JOIN db_departments ON department_id = category_department_id
