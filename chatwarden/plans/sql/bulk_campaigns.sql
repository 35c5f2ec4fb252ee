WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
SELECT wording, count(*) AS n_messages, count(DISTINCT sender_id) AS n_senders,
    count(DISTINCT recipient_id) AS n_recipients,
    count(*) FILTER (outcome = 'blocked') AS n_blocked,
    count(*) FILTER (outcome = 'masked') AS n_masked,
    min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM judged
WHERE wording IS NOT NULL
GROUP BY wording
HAVING n_recipients >= 10
