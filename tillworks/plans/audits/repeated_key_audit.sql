WITH lines AS (
    SELECT folder, file_name, value FROM catalog_files
    UNION ALL SELECT 'orders', file_name, value FROM order_files
    UNION ALL SELECT 'order_items', file_name, value FROM order_item_files
)
SELECT folder,
       TRY_CAST(regexp_extract(string_split(value, '|')[1], '^-?[0-9]{1,18}$') AS BIGINT) AS record_id,
       count(*) AS line_num, count(DISTINCT value) AS version_num, count(DISTINCT file_name) AS file_num
FROM lines
WHERE record_id IS NOT NULL
GROUP BY folder, record_id
HAVING count(*) > 1
