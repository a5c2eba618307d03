SELECT coalesce(f[1], f[-1]) AS order_item_id,
       coalesce(f[2], f[-1]) AS order_item_order_id,
       coalesce(f[3], f[-1]) AS order_item_product_id,
       coalesce(f[4], f[-1]) AS order_item_quantity,
       coalesce(f[5], f[-1]) AS order_item_subtotal,
       f[-1] AS order_item_product_price
FROM (SELECT *, string_split(value, '|') AS f FROM order_item_files)
