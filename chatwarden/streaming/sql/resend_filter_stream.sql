WITH
-- include message_records
SELECT log_offset, record_key, record_value
FROM messages
QUALIFY message_id IS NULL
    OR row_number() OVER (PARTITION BY message_id, sender_id ORDER BY log_offset) = 1
