-- Needs delivered.
unlisted_uses AS (
    SELECT token, count(*) AS n_uses, count(DISTINCT message_no) AS n_messages,
        count(DISTINCT sender_id) AS n_senders
    FROM (SELECT message_no, sender_id, unnest(tokens) AS token FROM delivered)
    WHERE token NOT IN (SELECT lower(entry) FROM active_entries)
    GROUP BY token
),
single_words AS (
    SELECT entry FROM active_entries
    WHERE regexp_full_match(entry, '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+')
),
