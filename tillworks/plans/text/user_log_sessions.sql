WITH events AS (
    SELECT TRY_CAST(regexp_extract(w[1] || ' ' || w[2], '^[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP) AS moment,
           TRY_CAST(regexp_extract(w[3], '^[uU](-?[0-9]{1,18})$', 1) AS BIGINT) AS user_id
    FROM (SELECT regexp_extract_all(value, '[^ \t]+') AS w FROM (SELECT DISTINCT value FROM user_logs))
    WHERE moment IS NOT NULL AND user_id IS NOT NULL
),
gaps AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY user_id ORDER BY moment) + INTERVAL 30 MINUTE AS opens
    FROM events
)
SELECT user_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS event_num
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY moment) AS session FROM gaps)
GROUP BY user_id, session
