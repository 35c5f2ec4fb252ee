WITH
-- include stored_messages
-- include rules
examples AS (SELECT * FROM labelled WHERE message_text IS NOT NULL),
candidates AS (
    SELECT token, count(*) FILTER (label = 1) AS n_abusive,
        count(*) FILTER (label = 0) AS n_harmless
    FROM (SELECT sender_id, label, unnest(list_distinct(tokens)) AS token FROM examples)
    WHERE token NOT IN (SELECT lower(entry) FROM active_entries)
    GROUP BY token
    HAVING count(DISTINCT sender_id) FILTER (label = 1) >= 3
)
SELECT token,
    (row_number() OVER (ORDER BY (n_abusive + 1) / (n_harmless + 1) DESC, token))::INT AS rank_no,
    n_abusive, n_harmless,
    ((n_abusive + 1) / (SELECT count(*) + 2 FROM examples WHERE label = 1))
        / ((n_harmless + 1) / (SELECT count(*) + 2 FROM examples WHERE label = 0)) AS lift
FROM candidates
QUALIFY rank_no <= 100
