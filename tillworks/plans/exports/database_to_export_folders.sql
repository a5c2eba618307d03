WITH records(table_name, record_id, fields) AS (
    SELECT 'departments', department_id, [department_id::VARCHAR, department_name] FROM db_departments
    UNION ALL
    SELECT 'categories', category_id, [category_id::VARCHAR, category_department_id::VARCHAR, category_name]
    FROM db_categories
    UNION ALL
    SELECT 'products', product_id,
           [product_id::VARCHAR, product_category_id::VARCHAR, product_name, product_description,
            product_price::VARCHAR, product_image]
    FROM db_products
    UNION ALL
    SELECT 'customers', customer_id,
           [customer_id::VARCHAR, customer_fname, customer_lname, customer_email, customer_street, customer_city]
    FROM db_customers
    UNION ALL
    SELECT 'orders', order_id,
           [order_id::VARCHAR, replace(strftime(order_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
            order_customer_id::VARCHAR, order_status]
    FROM db_orders
    UNION ALL
    SELECT 'order_items', order_item_id,
           [order_item_id::VARCHAR, order_item_order_id::VARCHAR, order_item_product_id::VARCHAR,
            order_item_quantity::VARCHAR, order_item_subtotal::VARCHAR, order_item_product_price::VARCHAR]
    FROM db_order_items
)
SELECT table_name, record_id,
       array_to_string(
           [coalesce(replace(replace(replace(replace(f, '\', '\\'), '|', '\|'), chr(10), '\n'), chr(13), '\r'), '\N')
            FOR f IN fields],
           '|'
       ) AS value
FROM records
