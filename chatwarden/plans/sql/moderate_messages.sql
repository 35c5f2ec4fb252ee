WITH RECURSIVE
-- include message_records
-- include current_verdicts
SELECT log_offset, record_key, message_id, sender_id, recipient_id, masked_text AS message_text,
    sent_at, outcome = 'masked' AS was_masked, record_ts::DATE AS record_day
FROM delivered
