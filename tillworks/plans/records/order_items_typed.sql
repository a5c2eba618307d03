SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS order_item_id,
       TRY_CAST(regexp_extract(f[2], '^-?[0-9]{1,18}$') AS BIGINT) AS order_item_order_id,
       TRY_CAST(regexp_extract(f[3], '^-?[0-9]{1,18}$') AS BIGINT) AS order_item_product_id,
       TRY_CAST(regexp_extract(f[4], '^-?[0-9]{1,18}$') AS BIGINT) AS order_item_quantity,
       TRY_CAST(regexp_extract(f[5], '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2)) AS order_item_subtotal,
       TRY_CAST(regexp_extract(f[6], '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2)) AS order_item_product_price
FROM (SELECT *, string_split(value, '|') AS f FROM order_item_files)
