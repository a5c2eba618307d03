SELECT nullif(f[1], '') AS _c0, nullif(f[2], '') AS _c1, nullif(f[3], '') AS _c2, f[4] AS _c3, '1' AS _c4
FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
WHERE f[4] = 'COMPLETE'
