WITH
-- include order_records
SELECT reader_group, log_partition, log_offset, status, order_id, username, created_at
FROM group_records
WHERE is_pending
