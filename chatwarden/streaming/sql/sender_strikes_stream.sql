WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
SELECT message_no, sender_id, lag(message_no, 2) OVER in_order AS first_message_no
FROM judged
WHERE sender_id IS NOT NULL AND outcome <> 'no_text'
WINDOW in_order AS (PARTITION BY sender_id ORDER BY message_no)
QUALIFY outcome <> 'clean'
    AND lag(outcome, 1) OVER in_order <> 'clean'
    AND lag(outcome, 2) OVER in_order <> 'clean'
    AND lag(outcome, 3, 'clean') OVER in_order = 'clean'
