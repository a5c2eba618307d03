SELECT order_item_id, order_item_order_id AS order_id, order_item_product_id AS product_id,
       order_item_quantity AS quantity, order_item_subtotal AS subtotal,
       order_customer_id AS customer_id, order_status,
       category_id, category_name, department_id, department_name,
       strftime(order_date, '%Y-%m') AS order_month
FROM db_order_items
LEFT JOIN db_orders ON db_orders.order_id = order_item_order_id
LEFT JOIN db_products ON product_id = order_item_product_id
LEFT JOIN db_categories ON category_id = product_category_id
LEFT JOIN db_departments ON department_id = category_department_id
