WITH
-- include order_records
SELECT reader_group, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (is_pending) AS n_pending,
    min(record_ts) FILTER (is_pending) AS oldest_pending_ts
FROM group_records
GROUP BY reader_group, log_partition, next_offset
