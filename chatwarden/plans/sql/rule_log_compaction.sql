WITH
-- include rules
dated AS (
    SELECT *, record_ts > max(record_ts) OVER (PARTITION BY log_name) - INTERVAL 168 HOURS AS is_recent
    FROM rule_records
),
candidates AS (
    SELECT * FROM dated
    WHERE record_key IS NOT NULL
    QUALIFY is_recent OR log_offset = max(log_offset) OVER (PARTITION BY log_name, record_key, is_recent)
)
SELECT log_name, log_offset, log_partition, record_key, record_value, record_ts
FROM candidates
QUALIFY is_recent OR record_value IS NOT NULL
    OR log_offset > min(log_offset) OVER (PARTITION BY log_name, record_key)
