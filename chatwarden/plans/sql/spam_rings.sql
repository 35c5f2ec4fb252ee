WITH RECURSIVE
-- include stored_messages
mailings AS (
    SELECT sender_id, wording
    FROM messages
    WHERE sender_id IS NOT NULL AND wording IS NOT NULL
    GROUP BY sender_id, wording
    HAVING count(DISTINCT recipient_id) >= 5
),
reached AS (
    SELECT sender_id, sender_id AS other_id FROM mailings
    UNION
    SELECT reached.sender_id, theirs.sender_id
    FROM reached
    JOIN mailings AS ours ON ours.sender_id = other_id
    JOIN mailings AS theirs USING (wording)
)
SELECT sender_id, min(other_id) AS ring_id, count(*) AS ring_size
FROM reached
GROUP BY sender_id
HAVING ring_size > 1
