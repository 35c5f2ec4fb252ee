WITH
-- include stored_messages
SELECT sender_id,
    time_bucket(INTERVAL 5 MINUTES, record_ts) - to_minutes(minutes_back) AS window_start,
    count(*) AS n_messages, count(DISTINCT recipient_id) AS n_recipients
FROM (SELECT *, unnest([0, 5]) AS minutes_back FROM messages WHERE sender_id IS NOT NULL)
GROUP BY sender_id, window_start
HAVING n_messages >= 15
