WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
in_turn AS (
    SELECT entry, sum(len(gaps) - 1)::BIGINT AS n_hits, count(*) AS n_messages,
        count(DISTINCT sender_id) AS n_senders
    FROM delivered JOIN masking USING (case_no) JOIN tries USING (case_no, step)
    WHERE len(gaps) > 1
    GROUP BY entry
),
on_its_own AS (
    SELECT entry, sum(n_hits)::BIGINT AS n_hits_alone
    FROM alone SEMI JOIN delivered USING (message_no)
    GROUP BY entry
)
SELECT entry, coalesce(n_hits, 0) AS n_hits, coalesce(n_messages, 0) AS n_messages,
    coalesce(n_senders, 0) AS n_senders, coalesce(n_hits_alone, 0) AS n_hits_alone
FROM active_entries LEFT JOIN in_turn USING (entry) LEFT JOIN on_its_own USING (entry)
