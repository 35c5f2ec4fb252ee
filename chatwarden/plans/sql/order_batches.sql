WITH
-- include order_records
SELECT log_partition, batch_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) AS n_records,
    count(*) FILTER (status = 'valid') AS n_valid,
    count(*) FILTER (status <> 'valid') AS n_unreadable,
    max(log_offset) + 1 AS next_offset
FROM (
    SELECT *,
        (row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) - 1) // 10 AS batch_no
    FROM order_records
)
GROUP BY log_partition, batch_no
