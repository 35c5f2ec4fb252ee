WITH keyed AS (
    FROM (
        WITH
        -- include message_records
        SELECT 'message_log' AS log_name, record_ts, record_key, sender_id AS body_key FROM messages
    )
    UNION ALL
    FROM (
        WITH
        -- include order_records
        SELECT 'order_log', record_ts, record_key, order_id
        FROM order_records
        WHERE status = 'valid'
    )
)
SELECT log_name, record_ts::DATE AS record_day, count(*) AS n_checked,
    count(*) FILTER (record_key IS NULL) AS n_missing_key,
    count(*) FILTER (record_key <> body_key) AS n_wrong_key
FROM keyed
WHERE body_key IS NOT NULL
GROUP BY log_name, record_day
