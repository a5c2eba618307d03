WITH lines AS (
    SELECT folder, file_name, value FROM catalog_files
    UNION ALL SELECT 'orders', file_name, value FROM order_files
    UNION ALL SELECT 'order_items', file_name, value FROM order_item_files
), layout (folder, place, column_name, kind) AS (
    VALUES
        ('departments', 1, 'department_id', 'integer'),
        ('departments', 2, 'department_name', 'text'),
        ('categories', 1, 'category_id', 'integer'),
        ('categories', 2, 'category_department_id', 'integer'),
        ('categories', 3, 'category_name', 'text'),
        ('products', 1, 'product_id', 'integer'),
        ('products', 2, 'product_category_id', 'integer'),
        ('products', 3, 'product_name', 'text'),
        ('products', 4, 'product_description', 'text'),
        ('products', 5, 'product_price', 'amount'),
        ('products', 6, 'product_image', 'text'),
        ('orders', 1, 'order_id', 'integer'),
        ('orders', 2, 'order_date', 'datetime'),
        ('orders', 3, 'order_customer_id', 'integer'),
        ('orders', 4, 'order_status', 'text'),
        ('order_items', 1, 'order_item_id', 'integer'),
        ('order_items', 2, 'order_item_order_id', 'integer'),
        ('order_items', 3, 'order_item_product_id', 'integer'),
        ('order_items', 4, 'order_item_quantity', 'integer'),
        ('order_items', 5, 'order_item_subtotal', 'amount'),
        ('order_items', 6, 'order_item_product_price', 'amount')
), cells AS (
    SELECT folder, column_name, kind, value, string_split(value, '|')[place] AS field,
           CASE kind
               WHEN 'integer' THEN TRY_CAST(regexp_extract(field, '^-?[0-9]{1,18}$') AS BIGINT)
               WHEN 'amount' THEN TRY_CAST(regexp_extract(field, '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2))
               WHEN 'datetime' THEN year(TRY_CAST(regexp_extract(field, '^[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP))
               ELSE length(field)
           END AS measure
    FROM layout LEFT JOIN lines USING (folder)
)
SELECT folder AS table_name, column_name, count(value) AS row_num, count(measure) AS filled_num,
       CASE WHEN kind <> 'datetime' THEN coalesce(sum(measure), 0) END::DECIMAL(38, 2) AS total
FROM cells
GROUP BY folder, column_name, kind
