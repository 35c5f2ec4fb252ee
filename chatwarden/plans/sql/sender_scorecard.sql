WITH RECURSIVE
-- include stored_messages
-- include stamped_verdicts
SELECT sender_id, count(*) AS n_messages, count(DISTINCT recipient_id) AS n_recipients,
    count(*) FILTER (outcome = 'blocked') AS n_blocked,
    count(*) FILTER (outcome = 'masked') AS n_masked,
    (n_blocked + n_masked) / n_messages AS trouble_rate,
    (SELECT count(*) FROM user_blocks WHERE blocked_id = sender_id) AS n_blockers
FROM judged
WHERE sender_id IS NOT NULL
GROUP BY sender_id
