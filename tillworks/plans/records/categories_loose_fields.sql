SELECT f[1] AS category_id, coalesce(f[2], f[-1]) AS category_department_id, f[-1] AS category_name
FROM (SELECT *, string_split(value, '|') AS f FROM catalog_files WHERE folder = 'categories')
