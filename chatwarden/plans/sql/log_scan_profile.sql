WITH records AS (
    SELECT *, make_timestamp(epoch_us(record_ts)) AS stamp,
        lag(record_ts) OVER (PARTITION BY log_name, log_partition ORDER BY log_offset)
            AS previous_ts
    FROM (
        SELECT 'message_log' AS log_name, * FROM message_log
        UNION ALL BY NAME SELECT 'block_log' AS log_name, * FROM block_log
        UNION ALL BY NAME SELECT 'word_log' AS log_name, * FROM word_log
        UNION ALL BY NAME SELECT 'order_log' AS log_name, * FROM order_log
    )
)
SELECT log_name, log_partition, count(*) AS n_records,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    min(stamp) AS first_ts, max(stamp) AS last_ts,
    count(DISTINCT record_key) AS n_keys,
    count(*) - count(record_key) AS n_null_keys,
    count(*) - count(record_value) AS n_null_values,
    count(*) FILTER (record_ts < previous_ts) AS n_backward
FROM records
GROUP BY log_name, log_partition
