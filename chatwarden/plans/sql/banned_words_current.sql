WITH
-- include rules
SELECT entry, row_number() OVER (ORDER BY entry) AS apply_order,
    length(regexp_replace(entry, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS mask_length
FROM active_entries
