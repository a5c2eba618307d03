SELECT TRY_CAST(regexp_extract(f[2], '^-?[0-9]{1,18}$') AS BIGINT) AS category_department_id,
       count(*) AS category_num
FROM (SELECT *, string_split(value, '|') AS f FROM catalog_files WHERE folder = 'categories')
GROUP BY category_department_id
ORDER BY category_department_id NULLS FIRST
