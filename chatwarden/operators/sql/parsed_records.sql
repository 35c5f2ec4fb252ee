-- Needs raw: the columns of a log, string_members and time_member.
documents_read AS (
    SELECT * REPLACE (make_timestamp(epoch_us(record_ts)) AS record_ts),
        record_value IS NULL OR regexp_full_match(record_value, '\s*null\s*') AS is_empty,
        -- DuckDB accepts trailing commas, NaN and Infinity, and would reformat unquoted numbers.
        CASE
            WHEN json_valid(record_value)
                AND regexp_matches(record_value, '^\s*\{')
                AND NOT regexp_matches(
                    regexp_replace(record_value, '"([^"\\]|\\.)*"', '""', 'g'),
                    '(?i),\s*[}\]]|nan|inf'
                )
            THEN regexp_replace(record_value, '(\w"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
        END AS body
    FROM raw
),
times_read AS (
    SELECT *, body ->> time_member AS time_text,
        regexp_replace(time_text, '(\.\d{6})\d+($|[Z+-])', '\1\2') AS cut_text,
        CASE
            WHEN regexp_full_match(
                time_text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)'
            )
            THEN epoch_us(TRY_CAST(
                regexp_replace(cut_text, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ
            ))
            WHEN regexp_full_match(time_text, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN trunc(TRY_CAST(cut_text AS DECIMAL(24, 12)) * 1000000)::BIGINT
        END AS micros
    FROM documents_read
),
parsed AS (
    SELECT *, make_timestamp(micros) AS time_value,
        body IS NOT NULL
        AND len(json_keys(body)) = len(list_distinct(json_keys(body)))
        AND NOT list_bool_or(list_transform(
            string_members,
            lambda member: coalesce(json_type(body, member) IN ('OBJECT', 'ARRAY'), false)
        ))
        AND (time_text IS NULL OR coalesce(year(time_value) BETWEEN 1 AND 9999, false))
            AS is_readable
    FROM times_read
),
