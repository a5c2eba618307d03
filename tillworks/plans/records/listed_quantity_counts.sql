SELECT column1, count(order_item_id) AS item_num
FROM (VALUES (1), (2), (3), (4), (5)) listed (column1)
LEFT JOIN db_order_items ON order_item_quantity = column1
GROUP BY column1
