WITH
-- include message_records
SELECT log_offset, record_key, record_ts, message_id, sender_id, recipient_id, message_text, sent_at
FROM messages
