WITH
-- include rules
SELECT * FROM periods
