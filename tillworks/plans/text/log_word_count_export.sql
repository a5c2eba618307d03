SELECT word || ', ' || count(*) AS value
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM user_logs)
GROUP BY word
