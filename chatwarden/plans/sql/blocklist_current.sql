WITH
-- include rules
SELECT record_key AS pair_key, log_offset, record_ts
FROM deciding
WHERE log_name = 'block_log' AND record_value = 'true'
