raw AS (
    SELECT *, ['id', 'senderId', 'recipientId', 'text'] AS string_members,
        'timestamp' AS time_member
    FROM message_log
),
-- include parsed_records
message_records AS (
    SELECT log_offset, record_key, record_value, record_ts,
        CASE WHEN is_empty THEN 'empty' WHEN is_readable THEN 'valid' ELSE 'malformed' END
            AS status,
        body ->> 'id' AS message_id,
        body ->> 'senderId' AS sender_id,
        body ->> 'recipientId' AS recipient_id,
        body ->> 'text' AS message_text,
        time_value AS sent_at,
        coalesce(recipient_id, 'null') || ':' || coalesce(sender_id, 'null') AS pair_key
    FROM parsed
),
messages AS (SELECT * FROM message_records WHERE status = 'valid'),
