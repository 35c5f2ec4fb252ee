WITH
-- include rules
stored AS (
    SELECT record_key AS pair_key,
        arg_max_null(record_value, log_offset) FILTER (record_ts < '2026-03-16') AS old_value,
        arg_max_null(record_value, log_offset) AS new_value
    FROM rule_records
    WHERE log_name = 'block_log' AND record_key IS NOT NULL
    GROUP BY record_key
)
SELECT *,
    CASE
        WHEN old_value IS NULL THEN 'insert'
        WHEN new_value IS NULL THEN 'delete'
        WHEN old_value <> new_value THEN 'update'
        ELSE 'keep'
    END AS change_kind
FROM stored
WHERE coalesce(old_value, new_value) IS NOT NULL
