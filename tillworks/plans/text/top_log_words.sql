WITH counts AS (
    SELECT word, count(*) AS count
    FROM (SELECT unnest(string_split(value, ' ')) AS word FROM user_logs)
    GROUP BY word
)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS place, word, count,
       count / sum(count) OVER () AS share
FROM counts
QUALIFY place <= 100
