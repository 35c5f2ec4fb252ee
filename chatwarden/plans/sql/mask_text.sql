WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
SELECT message_no, message_id, sender_id, recipient_id, masked_text AS message_text, sent_at
FROM judged
