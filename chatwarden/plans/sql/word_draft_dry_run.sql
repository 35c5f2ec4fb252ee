WITH RECURSIVE
-- include stored_messages
-- include rules
cases AS (
    SELECT *, 'infinity'::TIMESTAMP AS rules_at, unnest(['published', 'proposed']) AS word_list
    FROM messages
),
-- include verdicts
SELECT message_no,
    min(masked_text) FILTER (word_list = 'published') AS current_text,
    min(masked_text) FILTER (word_list = 'proposed') AS proposed_text
FROM delivered
GROUP BY message_no
HAVING current_text <> proposed_text
