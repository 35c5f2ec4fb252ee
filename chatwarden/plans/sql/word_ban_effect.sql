WITH
-- include stored_messages
-- include rules
-- include entry_patterns
SELECT ban.entry, starts_at,
    count(alone.entry) FILTER (messages.record_ts < starts_at) AS n_before,
    count(alone.entry) FILTER (messages.record_ts >= starts_at) AS n_after,
    count(*) FILTER (messages.record_ts < starts_at) AS total_before,
    count(*) FILTER (messages.record_ts >= starts_at) AS total_after
FROM word_periods AS ban
LEFT JOIN (SELECT * FROM messages WHERE message_text IS NOT NULL) AS messages
    ON starts_at - INTERVAL 7 DAYS <= messages.record_ts
    AND messages.record_ts < starts_at + INTERVAL 7 DAYS
LEFT JOIN alone ON alone.message_no = messages.message_no AND alone.entry = ban.entry
GROUP BY ban.entry, starts_at
