SELECT log_partition,
    lag(log_offset) OVER in_order + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    log_offset - lag(log_offset) OVER in_order - 1 AS n_missing,
    make_timestamp(epoch_us(lag(record_ts) OVER in_order)) AS ts_before,
    make_timestamp(epoch_us(record_ts)) AS ts_after
FROM order_log
WINDOW in_order AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY n_missing > 0
