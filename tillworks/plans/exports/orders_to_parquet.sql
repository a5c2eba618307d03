SELECT f[1] AS _1, f[2] AS _2, f[3] AS _3, f[4] AS _4, 1 AS _5
FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
