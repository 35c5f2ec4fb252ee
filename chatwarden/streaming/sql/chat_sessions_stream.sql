WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
pairs AS (
    SELECT least(sender_id, recipient_id) AS user_a, greatest(sender_id, recipient_id) AS user_b,
        record_ts, outcome
    FROM judged
    WHERE sender_id IS NOT NULL AND recipient_id IS NOT NULL
),
openers AS (
    SELECT user_a, user_b, record_ts AS first_ts
    FROM pairs
    QUALIFY record_ts - INTERVAL 30 MINUTES
        > lag(record_ts, 1, '-infinity') OVER (PARTITION BY user_a, user_b ORDER BY record_ts)
)
SELECT pairs.user_a, pairs.user_b, first_ts, max(record_ts) AS last_ts, count(*) AS n_messages,
    count(*) FILTER (outcome = 'blocked') AS n_blocked,
    count(*) FILTER (outcome = 'masked') AS n_masked
FROM pairs
ASOF JOIN openers
    ON pairs.user_a = openers.user_a AND pairs.user_b = openers.user_b AND record_ts >= first_ts
GROUP BY pairs.user_a, pairs.user_b, first_ts
