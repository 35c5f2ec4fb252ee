WITH RECURSIVE
-- include stored_messages
-- include stamped_verdicts
strikes AS (
    SELECT sender_id, record_ts, count(*) OVER (
        PARTITION BY sender_id ORDER BY epoch_us(record_ts) RANGE 86399999999 PRECEDING
    ) AS n_recent
    FROM judged
    WHERE outcome = 'masked' AND sender_id IS NOT NULL
)
SELECT sender_id, count(*) AS n_strikes, max(n_recent) AS peak_strikes,
    min(record_ts) FILTER (n_recent >= 3) AS first_flagged_at
FROM strikes
GROUP BY sender_id
HAVING peak_strikes >= 3
