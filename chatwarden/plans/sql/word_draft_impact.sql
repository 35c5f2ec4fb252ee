WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
changes AS (
    SELECT entry, 'add' AS change_kind FROM proposed_entries ANTI JOIN active_entries USING (entry)
    UNION ALL
    SELECT entry, 'remove' FROM active_entries ANTI JOIN proposed_entries USING (entry)
),
touched AS (
    SELECT entry, delivered.sender_id, outcome FROM alone JOIN delivered USING (message_no)
)
SELECT entry, change_kind, count(outcome) AS n_messages, count(DISTINCT sender_id) AS n_senders,
    count(*) FILTER (outcome = 'clean') AS n_clean
FROM changes LEFT JOIN touched USING (entry)
GROUP BY entry, change_kind
