SELECT f[1] AS order_id, f[2] AS order_date, f[3] AS customer_id, f[4] AS status, 1::BIGINT AS marker
FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
