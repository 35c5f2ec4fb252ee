WITH
-- include rules
newest AS (
    SELECT * FROM rule_records
    QUALIFY row_number()
        OVER (PARTITION BY log_name, record_key ORDER BY record_ts DESC, log_offset DESC) = 1
)
SELECT log_name, record_key AS rule_key, deciding.log_offset AS deciding_offset,
    newest.log_offset AS newest_offset,
    deciding.record_value IS NOT DISTINCT FROM 'true' AS is_active
FROM deciding JOIN newest USING (log_name, record_key)
WHERE is_active <> (newest.record_value IS NOT DISTINCT FROM 'true')
