WITH counted AS (
    SELECT order_id, order_customer_id AS customer_id, date_trunc('month', order_date) AS month,
           min(month) OVER (PARTITION BY order_customer_id) AS cohort
    FROM db_orders
    WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL
),
calendar AS (
    SELECT cohort, cohort_size,
           unnest(generate_series(cohort, (SELECT max(month) FROM counted), INTERVAL 1 MONTH)) AS month
    FROM (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM counted GROUP BY cohort)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month)::INTEGER AS month_offset,
       cohort_size,
       count(DISTINCT customer_id) AS active_num,
       active_num / cohort_size AS retention,
       coalesce(sum(order_item_subtotal), 0)::DECIMAL(28, 2) AS total_spend
FROM calendar
LEFT JOIN counted USING (cohort, month)
LEFT JOIN db_order_items ON order_item_order_id = order_id
GROUP BY cohort, month, cohort_size
