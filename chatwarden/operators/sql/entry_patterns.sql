-- DuckDB's \b knows only ASCII, so texts and entries get U+FDD0 U+FDD1 at every word boundary.
patterns AS MATERIALIZED (
    SELECT entry,
        lower(upper(regexp_extract(entry, '\pL+'))) AS first_word,
        length(regexp_replace(entry, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS mask_length,
        chr(64976) || chr(64977) AS boundary,
        regexp_replace(
            entry, '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+', boundary || '\0' || boundary, 'g'
        ) AS marked_entry,
        '(?i)' || boundary[2]
        || regexp_replace(regexp_escape(trim(marked_entry, boundary)), '[iIıİ]', '[iIıİ]', 'g')
        || boundary[1] AS pattern
    FROM (SELECT entry FROM word_periods UNION SELECT entry FROM proposed_entries)
    WHERE entry <> ''
),
worth_trying AS MATERIALIZED (
    SELECT *
    FROM (SELECT *, lower(upper(message_text)) AS folded FROM messages)
    JOIN patterns ON contains(folded, first_word)
),
-- What each entry would do to each message as the only entry.
alone AS MATERIALIZED (
    SELECT *,
        regexp_replace(
            message_text,
            '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+', boundary || '\0' || boundary, 'g'
        ) AS marked_text,
        list_transform(
            string_split_regex(marked_text, pattern), lambda gap: translate(gap, boundary, '')
        ) AS gaps,
        len(gaps) - 1 AS n_hits
    FROM worth_trying
    WHERE n_hits > 0
),
