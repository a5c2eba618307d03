WITH spend AS (
    SELECT order_customer_id AS customer_id, count(DISTINCT order_id) AS order_num,
           coalesce(sum(order_item_subtotal), 0)::DECIMAL(28, 2) AS total_spend
    FROM db_orders LEFT JOIN db_order_items ON order_item_order_id = order_id
    WHERE order_customer_id IS NOT NULL
    GROUP BY order_customer_id
)
SELECT (row_number() OVER (ORDER BY total_spend DESC, s.customer_id))::INTEGER AS place,
       s.customer_id,
       CASE WHEN c.customer_id IS NULL THEN '没有数据' ELSE customer_fname END AS customer_name,
       order_num, total_spend
FROM spend s LEFT JOIN db_customers c ON c.customer_id = s.customer_id
QUALIFY place <= 10
