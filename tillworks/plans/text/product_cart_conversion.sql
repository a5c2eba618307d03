WITH events AS (
    SELECT TRY_CAST(regexp_extract(w[1] || ' ' || w[2], '^[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP)::DATE AS day,
           TRY_CAST(regexp_extract(w[3], '^[uU](-?[0-9]{1,18})$', 1) AS BIGINT) AS customer_id,
           lower(regexp_extract(w[4], '^[A-Za-z]{4}$')) AS action,
           TRY_CAST(regexp_extract(w[6], '(?i)^/product/(-?[0-9]{1,18})$', 1) AS BIGINT) AS product_id
    FROM (SELECT regexp_extract_all(value, '[^ \t]+') AS w FROM (SELECT DISTINCT value FROM user_logs))
    WHERE day IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND action IN ('view', 'cart')
),
followed AS (
    SELECT *, EXISTS (
        FROM db_orders JOIN db_order_items ON order_item_order_id = order_id
        WHERE order_customer_id = customer_id AND order_item_product_id = product_id
          AND order_date::DATE BETWEEN day AND day + 7
    ) AS ordered
    FROM events
)
SELECT product_id,
       count(*) FILTER (action = 'view') AS view_num,
       count(*) FILTER (action = 'cart') AS cart_num,
       count(*) FILTER (action = 'cart' AND ordered) AS ordered_num,
       ordered_num / nullif(cart_num, 0) AS conversion
FROM followed
GROUP BY product_id
