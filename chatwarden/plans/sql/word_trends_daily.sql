WITH
-- include stored_messages
-- include rules
-- include entry_patterns
daily AS (
    SELECT record_ts::DATE AS record_day, entry, count(*) AS n_messages
    FROM alone SEMI JOIN active_entries USING (entry)
    GROUP BY record_day, entry
)
SELECT record_day,
    (row_number() OVER (PARTITION BY record_day ORDER BY n_messages DESC, entry))::INT AS rank_no,
    entry, n_messages,
    (
        SELECT coalesce(sum(n_messages), 0)::BIGINT FROM daily AS earlier
        WHERE earlier.entry = daily.entry AND daily.record_day - earlier.record_day BETWEEN 1 AND 7
    ) AS n_week_before
FROM daily
QUALIFY rank_no <= 10
