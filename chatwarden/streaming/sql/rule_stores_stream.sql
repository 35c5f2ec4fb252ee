WITH
-- include rules
SELECT log_name, record_key AS rule_key, record_value AS rule_value, log_offset,
    record_value = 'true' AS is_active
FROM deciding
WHERE record_value IS NOT NULL
