WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
-- include unlisted_tokens
spelled AS (
    SELECT word,
        regexp_extract_all(translate(lower(word), '01345аеорсух_', 'oieasaeopcyx'), '.') AS letters,
        list_filter(letters, lambda letter, place: letter IS DISTINCT FROM letters[place + 1])
            AS skeleton
    FROM (SELECT entry AS word FROM single_words UNION SELECT token FROM unlisted_uses)
)
SELECT entry, token, n_uses, n_messages
FROM (SELECT entry, skeleton FROM single_words JOIN spelled ON word = entry)
JOIN (SELECT * FROM unlisted_uses JOIN spelled ON word = token) USING (skeleton)
