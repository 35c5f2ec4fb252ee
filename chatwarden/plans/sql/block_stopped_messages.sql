WITH
-- include stored_messages
-- include rules
SELECT block.pair_key, starts_at, ends_at, count(message_no) AS n_stopped,
    min(record_ts) AS first_stopped_at, max(record_ts) AS last_stopped_at
FROM block_periods AS block
LEFT JOIN messages
    ON messages.pair_key = block.pair_key
    AND starts_at <= record_ts AND record_ts < coalesce(ends_at, 'infinity')
GROUP BY block.pair_key, starts_at, ends_at
