WITH cells AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS n, unnest([f[1], f[2], f[3], f[4], '1']) AS cell, f[4] AS status
    FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
), filled AS (
    SELECT 'csv' AS format, '_c' || (n - 1) AS column_path, 'string' AS data_type
    FROM cells WHERE status = 'COMPLETE' AND cell <> ''
    UNION ALL
    SELECT 'parquet', '_' || n, if(n = 5, 'int', 'string') FROM cells WHERE cell IS NOT NULL
    UNION ALL
    SELECT 'orc', if(n = 5, '_2', '_1._' || n), if(n = 5, 'int', 'string')
    FROM cells WHERE cell IS NOT NULL
    UNION ALL
    SELECT 'json', if(n = 5, '_2', '_1._' || n), if(n = 5, 'bigint', 'string')
    FROM cells WHERE cell IS NOT NULL
)
SELECT format, column_path, data_type, count(*) AS filled_num
FROM filled
GROUP BY format, column_path, data_type
