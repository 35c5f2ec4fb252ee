WITH
-- include order_records
SELECT order_id, username, created_at,
    count(*) OVER (PARTITION BY order_id) AS n_records,
    min(record_ts) OVER (PARTITION BY order_id) AS first_ts,
    record_ts AS last_ts
FROM order_records
WHERE order_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY order_id ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) = 1
