-- include rules
cases AS (SELECT *, record_ts AS rules_at, 'published' AS word_list FROM messages),
-- include verdicts
