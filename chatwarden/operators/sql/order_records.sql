raw AS (
    SELECT *, ['id', 'username'] AS string_members, 'createdAt' AS time_member FROM order_log
),
-- include parsed_records
order_records AS (
    SELECT log_partition, log_offset, record_key, record_ts,
        CASE
            WHEN is_empty THEN 'empty'
            WHEN NOT is_readable THEN 'malformed'
            WHEN NOT regexp_full_match(
                body ->> 'id', '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'
            ) THEN 'malformed'
            ELSE 'valid'
        END AS status,
        CASE WHEN status = 'valid' THEN lower(body ->> 'id') END AS order_id,
        CASE WHEN status = 'valid' THEN body ->> 'username' END AS username,
        CASE WHEN status = 'valid' THEN time_value END AS created_at
    FROM parsed
),
proper_orders AS (
    SELECT lower(order_id) AS order_id, username, make_timestamp(epoch_us(created_at)) AS created_at
    FROM order_outbox
    WHERE regexp_full_match(order_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
),
group_records AS (
    SELECT *, next_offset IS NULL OR log_offset >= next_offset AS is_pending
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT reader_group) FROM order_commits)) AS reader_group
        FROM order_records
    )
    LEFT JOIN (
        SELECT reader_group, log_partition, arg_max(next_offset, commit_no) AS next_offset
        FROM order_commits
        GROUP BY ALL
    ) USING (reader_group, log_partition)
),
