WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
hits AS (
    SELECT message_no, entry, mask_length, gaps, unnest(range(1, len(gaps))) AS hit_no
    FROM delivered JOIN masking USING (case_no) JOIN tries USING (case_no, step)
)
SELECT message_no, entry,
    (
        length(regexp_replace(
            array_to_string(gaps[:hit_no], ''), '[\x{10000}-\x{10FFFF}]', '..', 'g'
        ))
        + (hit_no - 1) * mask_length
    )::INT AS start_pos,
    mask_length
FROM hits
