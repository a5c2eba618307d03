WITH states AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^-?[0-9]{1,18}$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(f[2], '^[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP) AS order_date,
           TRY_CAST(regexp_extract(f[3], '^-?[0-9]{1,18}$') AS BIGINT) AS order_customer_id,
           f[4] AS order_status, file_name
    FROM (SELECT *, string_split(value, '|') AS f FROM order_files)
    WHERE len(f) >= 4 AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, file_name ORDER BY value DESC) = 1
),
changes AS (
    SELECT * FROM states
    WINDOW files AS (PARTITION BY order_id ORDER BY file_name)
    QUALIFY order_date IS DISTINCT FROM lag(order_date) OVER files
         OR order_customer_id IS DISTINCT FROM lag(order_customer_id) OVER files
         OR order_status IS DISTINCT FROM lag(order_status) OVER files
)
SELECT order_id, (row_number() OVER files)::INTEGER AS version_no, order_date, order_customer_id, order_status,
       file_name AS from_file, lead(file_name) OVER files AS until_file
FROM changes
WINDOW files AS (PARTITION BY order_id ORDER BY file_name)
