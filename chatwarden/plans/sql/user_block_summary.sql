WITH
-- include rules
blocks AS (
    SELECT *, unnest([blocker_id, blocked_id]) AS user_id,
        blocked_id || ':' || blocker_id IN (FROM active_blocks) AS is_mutual
    FROM user_blocks
)
SELECT user_id,
    count(*) FILTER (user_id = blocker_id) AS n_blocking,
    count(*) FILTER (user_id = blocked_id) AS n_blocked_by,
    count(*) FILTER (user_id = blocker_id AND is_mutual) AS n_mutual
FROM blocks
GROUP BY user_id
