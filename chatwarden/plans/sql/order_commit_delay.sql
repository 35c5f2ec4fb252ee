WITH
-- include order_records
SELECT record.reader_group, record.log_partition, log_offset, min(commit_no) AS commit_no,
    epoch_us(arg_min(committed_at, commit_no)) - epoch_us(record_ts) AS delay_micros
FROM group_records AS record
LEFT JOIN order_commits AS saved
    ON saved.reader_group = record.reader_group
    AND saved.log_partition = record.log_partition
    AND saved.next_offset > log_offset
GROUP BY record.reader_group, record.log_partition, log_offset, record_ts
