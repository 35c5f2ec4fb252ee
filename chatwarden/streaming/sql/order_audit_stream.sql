WITH
-- include order_records
SELECT log_partition, log_offset, status,
    CASE WHEN status = 'valid' THEN
        'Order[id=' || coalesce(order_id, 'null')
        || ', username=' || coalesce(username, 'null')
        || ', createdAt=' || CASE
            WHEN created_at IS NULL THEN 'null'
            WHEN epoch_us(created_at) % 1000000 = 0 THEN strftime(created_at, '%Y-%m-%dT%H:%M:%SZ')
            WHEN epoch_us(created_at) % 1000 = 0 THEN strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ')
            ELSE strftime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ')
        END || ']'
    END AS audit_line
FROM order_records
