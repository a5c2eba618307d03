WITH departments AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS department_id,
           f[2] AS department_name
    FROM (SELECT *, string_split(value, '|') AS f FROM catalog_files WHERE folder = 'departments')
), categories AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS category_id,
           TRY_CAST(regexp_extract(f[2], '^-?[0-9]{1,18}$') AS BIGINT) AS category_department_id,
           f[3] AS category_name
    FROM (SELECT *, string_split(value, '|') AS f FROM catalog_files WHERE folder = 'categories')
), products AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(f[2], '^-?[0-9]{1,18}$') AS BIGINT) AS product_category_id
    FROM (SELECT *, string_split(value, '|') AS f FROM catalog_files WHERE folder = 'products')
), items AS (
    SELECT TRY_CAST(regexp_extract(f[3], '^-?[0-9]{1,18}$') AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(f[5], '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2)) AS subtotal
    FROM (SELECT *, string_split(value, '|') AS f FROM order_item_files)
), sales AS (
    SELECT department_id, round(sum(subtotal), 1)::DECIMAL(28, 1) AS total_sales
    FROM items
    LEFT JOIN products USING (product_id)
    LEFT JOIN categories ON category_id = product_category_id
    LEFT JOIN departments ON department_id = category_department_id
    GROUP BY department_id
), reported AS (
    SELECT department_id FROM departments WHERE department_id IS NOT NULL
    UNION SELECT department_id FROM sales
)
SELECT r.department_id,
       (SELECT count(*) FROM categories WHERE category_department_id = r.department_id) AS category_num,
       total_sales
FROM reported r LEFT JOIN sales s ON s.department_id IS NOT DISTINCT FROM r.department_id
ORDER BY r.department_id NULLS FIRST
