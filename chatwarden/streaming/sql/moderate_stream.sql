WITH RECURSIVE
-- include message_records
-- include current_verdicts
SELECT log_offset, record_key,
    rtrim(json_object(
        'id', message_id, 'senderId', sender_id, 'recipientId', recipient_id, 'text', masked_text
    )::VARCHAR, '}')
    || ',"timestamp":'
    || coalesce((epoch_us(sent_at) * 0.000001)::DECIMAL(21, 9)::VARCHAR, 'null')
    || '}' AS record_value
FROM delivered
