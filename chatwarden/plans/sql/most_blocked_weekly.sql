WITH
-- include rules
weekly AS (
    SELECT date_trunc('week', starts_at)::DATE AS week_start,
        split_part(pair_key, ':', 2) AS user_id,
        count(DISTINCT pair_key) AS n_blockers
    FROM block_periods
    WHERE regexp_full_match(pair_key, '[^:]+:[^:]+') AND split_part(pair_key, ':', 1) <> user_id
    GROUP BY week_start, user_id
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY n_blockers DESC, user_id))::INT AS rank_no,
    user_id, n_blockers
FROM weekly
QUALIFY rank_no <= 20
