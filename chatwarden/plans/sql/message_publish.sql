WITH
-- include stored_messages
SELECT message_no, sender_id AS record_key,
    json_object(
        'id', message_id, 'senderId', sender_id, 'recipientId', recipient_id, 'text', message_text,
        'timestamp', strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%fZ')
    )::VARCHAR AS record_value
FROM messages
