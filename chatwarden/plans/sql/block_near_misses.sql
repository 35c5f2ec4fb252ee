WITH
-- include stored_messages
-- include rules
SELECT message_no, messages.pair_key, min(block.pair_key) AS rule_key, count(*) AS n_rules
FROM messages
JOIN active_blocks AS block
    ON lower(replace(block.pair_key, ' ', '')) = lower(replace(messages.pair_key, ' ', ''))
GROUP BY message_no, messages.pair_key
HAVING NOT bool_or(block.pair_key = messages.pair_key)
