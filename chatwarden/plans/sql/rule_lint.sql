WITH
-- include rules
checked AS (
    SELECT log_name, log_offset, unnest([
        CASE WHEN record_key IS NULL THEN 'null_key' END,
        CASE WHEN record_value NOT IN ('true', 'false') THEN 'odd_flag' END,
        CASE WHEN log_name = 'block_log' THEN
            CASE
                WHEN NOT regexp_full_match(record_key, '[^:]+:[^:]+') THEN 'bad_pair'
                WHEN split_part(record_key, ':', 1) = split_part(record_key, ':', 2)
                    THEN 'self_block'
            END
        END,
        CASE WHEN log_name = 'block_log' AND contains(record_key, ' ') THEN 'has_space' END,
        CASE
            WHEN log_name = 'word_log' AND NOT regexp_full_match(
                record_key[1] || record_key[-1], '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'
            ) THEN 'bad_edge'
        END,
        CASE WHEN log_name = 'word_log' AND lower(record_key) <> record_key THEN 'not_lower' END
    ]) AS problem
    FROM rule_records
)
SELECT * FROM checked WHERE problem IS NOT NULL
