WITH RECURSIVE
-- include stored_messages
-- include stamped_and_current_verdicts
SELECT recipient_id, count(*) AS n_messages,
    count(*) FILTER (outcome = 'blocked') AS n_blocked,
    count(*) FILTER (outcome = 'masked') AS n_masked,
    count(DISTINCT sender_id) FILTER (outcome IN ('blocked', 'masked')) AS n_trouble_senders,
    count(*) FILTER (outcome = 'clean' AND outcome_now IN ('blocked', 'masked')) AS n_missed
FROM compared
WHERE recipient_id IS NOT NULL
GROUP BY recipient_id
