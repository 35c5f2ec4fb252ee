WITH RECURSIVE
-- include message_records
-- include rules
cases AS (
    SELECT *, 'published' AS word_list,
        ['2026-03-09', '2026-03-16', '2026-03-23', 'infinity']::TIMESTAMP[] AS cuts,
        (1 + len(list_filter(cuts, lambda cut: cut <= record_ts)))::INT AS round_no,
        cuts[round_no] - INTERVAL 1 MICROSECOND AS rules_at
    FROM messages
),
-- include verdicts
SELECT log_offset, round_no, record_key, message_id, masked_text AS message_text FROM delivered
