WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
SELECT message_no, message_id, sender_id, message_text AS original_text, masked_text
FROM judged
WHERE outcome = 'masked'
