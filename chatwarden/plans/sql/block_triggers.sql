WITH RECURSIVE
-- include stored_messages
-- include stamped_verdicts
SELECT block.pair_key, starts_at, message_no, message_text AS original_text, outcome,
    epoch_us(starts_at) - epoch_us(record_ts) AS lead_micros
FROM block_periods AS block
LEFT JOIN judged ON judged.pair_key = block.pair_key AND record_ts < starts_at
QUALIFY row_number()
    OVER (PARTITION BY block.pair_key, starts_at ORDER BY record_ts DESC, message_no DESC) = 1
