WITH
-- include stored_messages
-- include rules
SELECT pair_key, count(DISTINCT [recipient_id, sender_id]) AS n_pairs, count(*) AS n_messages,
    pair_key IN (FROM active_blocks) AS is_blocked
FROM messages
GROUP BY pair_key
HAVING n_pairs > 1
