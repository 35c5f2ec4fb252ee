rule_records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(record_ts)) AS record_ts)
    FROM (
        SELECT 'block_log' AS log_name, * FROM block_log
        UNION ALL BY NAME
        SELECT 'word_log' AS log_name, * FROM word_log
    )
),
deciding AS (
    SELECT * FROM rule_records
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_name, record_key ORDER BY log_offset DESC) = 1
),
active_blocks AS (
    SELECT record_key AS pair_key FROM deciding
    WHERE log_name = 'block_log' AND record_value = 'true'
),
user_blocks AS (
    SELECT split_part(pair_key, ':', 1) AS blocker_id, split_part(pair_key, ':', 2) AS blocked_id
    FROM active_blocks
    WHERE regexp_full_match(pair_key, '[^:]+:[^:]+') AND blocker_id <> blocked_id
),
active_entries AS (
    SELECT record_key AS entry FROM deciding WHERE log_name = 'word_log' AND record_value = 'true'
),
proposed_entries AS (
    SELECT entry
    FROM (
        SELECT entry, NULL AS draft_no, 'true' AS flag FROM active_entries
        UNION ALL
        SELECT record_key, draft_no, record_value FROM word_drafts WHERE record_key IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY entry ORDER BY draft_no DESC NULLS LAST) = 1
        AND flag = 'true'
),
rule_states AS (
    SELECT DISTINCT log_name, record_key, record_ts,
        arg_max(record_value IS NOT DISTINCT FROM 'true', log_offset)
            OVER (PARTITION BY log_name, record_key ORDER BY record_ts) AS is_active
    FROM rule_records
    WHERE record_key IS NOT NULL
),
rule_changes AS (
    SELECT * FROM rule_states
    QUALIFY is_active
        <> lag(is_active, 1, false) OVER (PARTITION BY log_name, record_key ORDER BY record_ts)
),
periods AS (
    SELECT log_name, record_key AS rule_key, record_ts AS starts_at,
        lead(record_ts) OVER (PARTITION BY log_name, record_key ORDER BY record_ts) AS ends_at
    FROM rule_changes
    QUALIFY is_active
),
block_periods AS (
    SELECT rule_key AS pair_key, starts_at, ends_at FROM periods WHERE log_name = 'block_log'
),
word_periods AS (
    SELECT rule_key AS entry, starts_at, ends_at FROM periods WHERE log_name = 'word_log'
),
