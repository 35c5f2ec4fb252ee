WITH
-- include stored_messages
-- include rules
states AS (
    SELECT message_no, pair_key, seconds,
        arg_max_null(record_value, log_offset) IS NOT DISTINCT FROM 'true' AS is_blocked
    FROM (SELECT *, unnest([-1, 0, 1]) AS seconds FROM messages) AS probe
    LEFT JOIN rule_records AS record
        ON log_name = 'block_log' AND record_key = pair_key
        AND record.record_ts <= probe.record_ts + to_seconds(seconds)
    GROUP BY message_no, pair_key, seconds
)
SELECT message_no, pair_key,
    bool_or(is_blocked AND seconds = -1) AS blocked_before,
    bool_or(is_blocked AND seconds = 0) AS blocked_on_time,
    bool_or(is_blocked AND seconds = 1) AS blocked_after
FROM states
GROUP BY message_no, pair_key
HAVING count(DISTINCT is_blocked) = 2
