WITH RECURSIVE entries AS (
    SELECT DISTINCT order_item_order_id AS order_id, order_item_product_id AS product_id
    FROM db_order_items
    WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) AS basket_num FROM entries
), frequent (products, holders) AS (
    SELECT [product_id], list(order_id) FROM entries GROUP BY product_id
    UNION ALL
    SELECT list_append(products, product_id), list(order_id)
    FROM (SELECT products, unnest(holders) AS order_id FROM frequent) JOIN entries USING (order_id)
    WHERE product_id > products[-1]
    GROUP BY products, product_id
    HAVING count(*) >= 5 AND count(*) * 2000 >= (SELECT basket_num FROM baskets)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
       len(holders) AS order_num, len(holders) / (SELECT basket_num FROM baskets) AS support
FROM frequent
WHERE len(products) > 1
