WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
hits AS (
    SELECT message_no, entry, gaps, unnest(range(1, len(gaps))) AS hit_no
    FROM alone SEMI JOIN active_entries USING (entry)
),
covered AS (
    SELECT DISTINCT message_no,
        length(array_to_string(gaps[:hit_no], '')) + (hit_no - 1) * length(entry)
            + unnest(generate_series(1, length(entry))) AS place
    FROM hits
)
SELECT message_no, masked_text, count(*) AS n_exposed
FROM covered JOIN delivered USING (message_no)
WHERE regexp_full_match(message_text[place], '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+')
    AND regexp_replace(masked_text, '[\x{10000}-\x{10FFFF}]', '..', 'g')[
        length(regexp_replace(message_text[:place], '[\x{10000}-\x{10FFFF}]', '..', 'g'))
    ] <> '*'
GROUP BY message_no, masked_text
