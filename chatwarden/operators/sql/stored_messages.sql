messages AS (
    SELECT
        * REPLACE (
            make_timestamp(epoch_us(sent_at)) AS sent_at,
            make_timestamp(epoch_us(record_ts)) AS record_ts
        ),
        coalesce(recipient_id, 'null') || ':' || coalesce(sender_id, 'null') AS pair_key,
        -- DuckDB's lower() lacks the two special cases of Unicode: final sigma and dotted I.
        list_transform(
            regexp_extract_all(message_text, '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'),
            lambda run: lower(
                regexp_replace(replace(run, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')
            )
        ) AS tokens,
        CASE WHEN len(tokens) >= 5 THEN array_to_string(tokens, ' ') END AS wording
    FROM chat_messages
),
labelled AS (
    SELECT messages.*, abusive AS label
    FROM messages JOIN message_reviews USING (message_no)
    WHERE abusive IN (0, 1)
    QUALIFY row_number()
        OVER (PARTITION BY message_no ORDER BY reviewed_at DESC, review_no DESC) = 1
),
