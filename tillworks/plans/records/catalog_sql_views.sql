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
)
SELECT product_id, category_id, category_name, department_id, department_name
FROM products
LEFT JOIN categories ON category_id = product_category_id
LEFT JOIN departments ON department_id = category_department_id
