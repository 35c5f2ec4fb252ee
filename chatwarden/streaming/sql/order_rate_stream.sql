WITH
-- include order_records
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n_records,
    count(DISTINCT order_id) AS n_orders,
    max(epoch_us(record_ts) - epoch_us(created_at)) AS max_delay_micros
FROM order_records
WHERE created_at IS NOT NULL
GROUP BY hour_start
