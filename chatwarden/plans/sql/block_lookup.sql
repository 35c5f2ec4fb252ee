WITH
-- include stored_messages
-- include rules
SELECT message_no, pair_key, record_value AS block_flag,
    record_value IS NOT DISTINCT FROM 'true' AS is_blocked
FROM messages LEFT JOIN deciding ON log_name = 'block_log' AND record_key = pair_key
