WITH RECURSIVE
-- include stored_messages
-- include stamped_verdicts
contacts AS (
    SELECT *, record_ts::DATE AS record_day, outcome IN ('blocked', 'masked') AS is_hostile,
        min(record_ts::DATE) OVER (PARTITION BY recipient_id, sender_id) AS first_day
    FROM judged
    WHERE sender_id <> recipient_id
)
SELECT recipient_id, record_day, count(DISTINCT sender_id) AS n_senders,
    count(DISTINCT sender_id) FILTER (is_hostile) AS n_hostile_senders,
    count(DISTINCT sender_id) FILTER (is_hostile AND first_day = record_day) AS n_hostile_strangers,
    count(*) FILTER (is_hostile) AS n_hostile_messages
FROM contacts
GROUP BY recipient_id, record_day
HAVING n_hostile_senders >= 3 AND 2 * n_hostile_senders >= n_senders
