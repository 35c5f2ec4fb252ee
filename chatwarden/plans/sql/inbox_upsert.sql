WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
SELECT recipient_id, sender_id,
    count(*) OVER (PARTITION BY recipient_id, sender_id) AS n_delivered,
    message_no AS last_message_no, record_ts AS last_ts, masked_text AS last_text
FROM delivered
WHERE recipient_id IS NOT NULL AND sender_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY recipient_id, sender_id ORDER BY record_ts DESC, message_no DESC) = 1
