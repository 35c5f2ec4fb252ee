WITH RECURSIVE
-- include stored_messages
-- include current_verdicts
-- include unlisted_tokens
-- DuckDB's levenshtein() counts bytes, so the steps are spelled out, with ? for any character.
steps AS (
    SELECT entry, unnest([
        word[:kept] || '?' || word[kept + 1:],
        word[:kept] || '?' || word[kept + 2:],
        word[:kept] || word[kept + 2:]
    ]) AS shape
    FROM (
        SELECT entry, lower(entry) AS word, unnest(generate_series(0, length(entry))) AS kept
        FROM single_words
        WHERE length(entry) >= 5
    )
),
shapes AS (
    SELECT *, unnest([token, token[:kept] || '?' || token[kept + 2:]]) AS shape
    FROM (SELECT *, unnest(range(length(token))) AS kept FROM unlisted_uses)
)
SELECT DISTINCT entry, token, n_uses, n_senders FROM steps JOIN shapes USING (shape)
