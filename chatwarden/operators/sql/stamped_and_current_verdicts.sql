-- include rules
cases AS (
    SELECT *, unnest([record_ts, 'infinity'::TIMESTAMP]) AS rules_at, 'published' AS word_list
    FROM messages
),
-- include verdicts
compared AS (
    SELECT stamped.*, today.outcome AS outcome_now, today.delivered_text AS delivered_text_now
    FROM judged AS stamped JOIN judged AS today USING (message_no)
    WHERE isfinite(stamped.rules_at) AND NOT isfinite(today.rules_at)
),
