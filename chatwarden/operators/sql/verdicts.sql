-- Needs cases: messages with rules_at, the instant whose rules apply, and word_list.
-- include entry_patterns
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS case_no, lower(upper(message_text)) AS folded, * FROM cases
),
listed AS (
    SELECT * FROM patterns JOIN (
        SELECT 'published' AS word_list, * FROM word_periods
        UNION ALL
        SELECT 'proposed', entry, '-infinity'::TIMESTAMP, NULL FROM proposed_entries
    ) USING (entry)
),
tries AS MATERIALIZED (
    SELECT case_no, row_number() OVER (PARTITION BY case_no ORDER BY entry) AS step, listed.*
    FROM numbered JOIN listed
        ON numbered.word_list = listed.word_list
        AND starts_at <= rules_at AND (ends_at IS NULL OR rules_at < ends_at)
        AND contains(folded, first_word)
),
masking AS (
    SELECT case_no, 0::BIGINT AS step, NULL::VARCHAR[] AS gaps, message_text AS result
    FROM numbered
    UNION ALL
    SELECT tries.case_no, tries.step,
        list_transform(
            string_split_regex(
                regexp_replace(
                    result,
                    '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+', boundary || '\0' || boundary, 'g'
                ),
                pattern
            ),
            lambda gap: translate(gap, boundary, '')
        ) AS new_gaps,
        array_to_string(list_transform(
            new_gaps, lambda gap, place: if(place = 1, '', repeat('*', mask_length)) || gap
        ), '')
    FROM masking JOIN tries ON tries.case_no = masking.case_no AND tries.step = masking.step + 1
),
outcomes AS (
    SELECT numbered.*, masked_text,
        CASE
            WHEN EXISTS (
                SELECT 1 FROM block_periods AS block
                WHERE block.pair_key = numbered.pair_key
                    AND starts_at <= rules_at AND (ends_at IS NULL OR rules_at < ends_at)
            ) THEN 'blocked'
            WHEN message_text IS NULL THEN 'no_text'
            WHEN masked_text <> message_text THEN 'masked'
            ELSE 'clean'
        END AS outcome
    FROM numbered
    JOIN (SELECT case_no, arg_max(result, step) AS masked_text FROM masking GROUP BY case_no)
        USING (case_no)
),
judged AS (
    SELECT *, CASE WHEN outcome IN ('masked', 'clean') THEN masked_text END AS delivered_text
    FROM outcomes
),
delivered AS (SELECT * FROM judged WHERE delivered_text IS NOT NULL),
