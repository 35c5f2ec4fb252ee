WITH
-- include stored_messages
-- include rules
-- include entry_patterns
matched AS (SELECT entry, label FROM alone JOIN labelled USING (message_no))
SELECT entry, count(label) AS n_matched, count(*) FILTER (label = 1) AS n_abusive,
    n_abusive / nullif(n_matched, 0) AS hit_precision,
    n_abusive / nullif((SELECT count(*) FROM labelled WHERE label = 1), 0) AS hit_recall
FROM active_entries LEFT JOIN matched USING (entry)
GROUP BY entry
