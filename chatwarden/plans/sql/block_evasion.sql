WITH RECURSIVE
-- include stored_messages
-- include stamped_verdicts
SELECT passed.message_no, passed.sender_id, recipient_id,
    stopped.message_no AS blocked_message_no, stopped.sender_id AS blocked_sender_id
FROM judged AS passed JOIN judged AS stopped USING (recipient_id, message_text)
WHERE length(message_text) >= 10
    AND passed.outcome <> 'blocked' AND stopped.outcome = 'blocked'
    AND passed.sender_id <> stopped.sender_id
    AND stopped.record_ts < passed.record_ts
    AND passed.record_ts <= stopped.record_ts + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY passed.message_no ORDER BY stopped.record_ts DESC, stopped.message_no DESC
) = 1
