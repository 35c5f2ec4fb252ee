WITH rewinds AS (
    SELECT reader_group, log_partition, commit_no,
        make_timestamp(epoch_us(committed_at)) AS committed_at,
        lag(next_offset) OVER (PARTITION BY reader_group, log_partition ORDER BY commit_no)
            AS from_offset,
        next_offset AS to_offset
    FROM (SELECT DISTINCT * FROM order_commits)
    QUALIFY to_offset < from_offset
)
SELECT *,
    (
        SELECT count(*) FROM order_log
        WHERE log_partition = rewinds.log_partition
            AND to_offset <= log_offset AND log_offset < from_offset
    ) AS n_reread
FROM rewinds
