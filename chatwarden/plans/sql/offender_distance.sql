WITH RECURSIVE
-- include stored_messages
-- include rules
contacts AS (
    SELECT sender_id, recipient_id FROM messages WHERE sender_id <> recipient_id
    INTERSECT
    SELECT recipient_id, sender_id FROM messages
),
reached (user_id, hops, nearest_offender) USING KEY (user_id) AS (
    SELECT blocked_id, 0, blocked_id FROM user_blocks GROUP BY blocked_id HAVING count(*) >= 5
    UNION ALL
    SELECT recipient_id, min(hops) + 1, min(nearest_offender)
    FROM reached JOIN contacts ON sender_id = user_id
    WHERE recipient_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY recipient_id
)
SELECT * FROM reached
