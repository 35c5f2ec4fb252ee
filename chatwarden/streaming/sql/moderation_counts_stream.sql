WITH RECURSIVE
-- include message_records
-- include current_verdicts
SELECT date_trunc('hour', sent_at) AS hour_start, outcome, count(*) AS n_messages
FROM judged
WHERE sent_at IS NOT NULL
GROUP BY hour_start, outcome
