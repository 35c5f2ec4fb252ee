WITH
-- include order_records
SELECT unnest(['single_reader', 'batch_reader']) AS reader_group, * FROM proper_orders
