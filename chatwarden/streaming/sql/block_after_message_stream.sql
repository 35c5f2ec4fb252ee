WITH
-- include stored_messages
SELECT message_no, log_offset AS block_offset, pair_key,
    epoch_us(block_log.record_ts) - epoch_us(messages.record_ts) AS delay_micros
FROM messages JOIN block_log ON record_key = pair_key
WHERE record_value = 'true' AND delay_micros BETWEEN 1 AND 600000000
