WITH sales AS (
    SELECT department_id, product_id, product_name,
           coalesce(sum(order_item_subtotal), 0)::DECIMAL(28, 2) AS total_sales
    FROM db_order_items
    JOIN db_products ON product_id = order_item_product_id
    JOIN db_categories ON category_id = product_category_id
    JOIN db_departments ON department_id = category_department_id
    GROUP BY department_id, product_id, product_name
)
SELECT department_id,
       (row_number() OVER (PARTITION BY department_id ORDER BY total_sales DESC, product_id))::INTEGER AS place,
       product_id, product_name, total_sales
FROM sales
QUALIFY place <= 10
