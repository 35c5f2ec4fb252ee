WITH
-- include message_records
SELECT message_id, count(*) AS n_records,
    count(DISTINCT [sender_id, recipient_id, message_text]) AS n_versions,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM messages
WHERE message_id IS NOT NULL
GROUP BY message_id
HAVING n_records > 1
