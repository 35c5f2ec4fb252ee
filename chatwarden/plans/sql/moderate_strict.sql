WITH RECURSIVE
-- include message_records
-- include current_verdicts
handled AS (
    SELECT log_offset, outcome, delivered_text AS message_text
    FROM judged
    WHERE outcome <> 'blocked'
    UNION ALL
    SELECT log_offset, status, NULL FROM message_records WHERE status = 'malformed'
)
SELECT * FROM handled
QUALIFY count(*) FILTER (outcome IN ('malformed', 'no_text'))
    OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
