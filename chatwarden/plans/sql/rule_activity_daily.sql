WITH
-- include rules
calendar AS (
    SELECT log_name,
        unnest(generate_series(min(record_ts)::DATE, max(record_ts)::DATE, INTERVAL 1 DAY))::DATE
            AS record_day
    FROM rule_records
    GROUP BY log_name
),
written AS (
    SELECT log_name, record_ts::DATE AS record_day, count(*) AS n FROM rule_records GROUP BY ALL
)
SELECT log_name, record_day, coalesce(n, 0) AS n_records,
    count(*) FILTER (starts_at::DATE = record_day) AS n_started,
    count(*) FILTER (ends_at::DATE = record_day) AS n_ended,
    count(*) FILTER (
        starts_at::DATE <= record_day AND (ends_at IS NULL OR ends_at::DATE > record_day)
    ) AS n_active
FROM calendar LEFT JOIN written USING (log_name, record_day) LEFT JOIN periods USING (log_name)
GROUP BY log_name, record_day, n
