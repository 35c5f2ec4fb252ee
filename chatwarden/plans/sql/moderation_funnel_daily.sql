WITH RECURSIVE
-- include message_records
-- include stamped_verdicts
SELECT record_ts::DATE AS record_day,
    count(*) AS n_records,
    count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'blocked') AS n_blocked,
    count(*) FILTER (outcome = 'no_text') AS n_no_text,
    count(*) FILTER (outcome = 'masked') AS n_masked,
    count(*) FILTER (outcome = 'clean') AS n_clean
FROM message_records LEFT JOIN (SELECT log_offset, outcome FROM judged) USING (log_offset)
GROUP BY record_day
