-- include rules
cases AS (SELECT *, 'infinity'::TIMESTAMP AS rules_at, 'published' AS word_list FROM messages),
-- include verdicts
