SELECT nullif(f[1], '') AS order_id, f[4] AS status
FROM (SELECT string_split(value, '|') AS f FROM order_files)
WHERE f[4] = 'COMPLETE'
