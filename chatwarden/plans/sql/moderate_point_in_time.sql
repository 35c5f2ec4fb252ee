WITH RECURSIVE
-- include message_records
-- include stamped_verdicts
SELECT log_offset, message_id, outcome, delivered_text AS message_text FROM judged
