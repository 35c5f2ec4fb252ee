WITH
-- include order_records
SELECT order_id, count(*) FILTER (NOT in_log) AS n_outbox, count(*) FILTER (in_log) AS n_log,
    CASE
        WHEN n_log = 0 THEN 'unsent'
        WHEN n_outbox = 0 THEN 'log_only'
        WHEN count(DISTINCT [username]) > 1 THEN 'conflict'
        ELSE 'matched'
    END AS status
FROM (
    SELECT order_id, username, false AS in_log FROM proper_orders
    UNION ALL
    SELECT order_id, username, true FROM order_records WHERE order_id IS NOT NULL
)
GROUP BY order_id
