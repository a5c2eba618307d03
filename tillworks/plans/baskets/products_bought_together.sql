WITH entries AS (
    SELECT DISTINCT order_item_order_id AS order_id, order_item_product_id AS product_id
    FROM db_order_items
    WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS order_num
    FROM entries a JOIN entries b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY order_num DESC, partner_id))::INTEGER AS place,
       partner_id, order_num
FROM pairs
QUALIFY place <= 5
