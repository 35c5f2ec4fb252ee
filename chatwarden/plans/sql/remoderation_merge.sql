WITH RECURSIVE
-- include stored_messages
-- include stamped_and_current_verdicts
SELECT message_no,
    CASE
        WHEN delivered_text IS NULL THEN 'insert'
        WHEN delivered_text_now IS NULL THEN 'delete'
        ELSE 'update'
    END AS change_kind,
    delivered_text AS old_text, delivered_text_now AS new_text
FROM compared
WHERE delivered_text IS DISTINCT FROM delivered_text_now
