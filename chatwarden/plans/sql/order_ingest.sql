WITH
-- include order_records
SELECT log_partition, log_offset, record_key, order_id, username, created_at
FROM order_records
WHERE status = 'valid'
