WITH lines AS (
    SELECT folder, file_name, value FROM catalog_files
    UNION ALL SELECT 'orders', file_name, value FROM order_files
    UNION ALL SELECT 'order_items', file_name, value FROM order_item_files
)
SELECT folder, file_name, count(*) AS line_num,
       count(*) FILTER (WHERE value = '') AS empty_line_num,
       sum(strlen(value) + 1)::BIGINT AS byte_num,
       min(len(string_split(value, '|')))::INTEGER AS min_fields,
       max(len(string_split(value, '|')))::INTEGER AS max_fields
FROM lines
GROUP BY folder, file_name
