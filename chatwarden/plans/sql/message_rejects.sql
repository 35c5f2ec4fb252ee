WITH
-- include message_records
-- include rules
SELECT log_offset, if(status = 'valid', 'no_text', status) AS reason,
    record_key, record_value, record_ts
FROM message_records
WHERE status = 'malformed'
    OR (status = 'valid' AND message_text IS NULL AND pair_key NOT IN (FROM active_blocks))
