WITH
-- include message_records
-- include rules
SELECT log_offset, record_key, record_value FROM messages ANTI JOIN active_blocks USING (pair_key)
