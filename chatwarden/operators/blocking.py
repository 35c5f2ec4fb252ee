"""Blocklist lookups. Blocks are directional: `alice:bob` blocks messages from bob to alice.

The blocklist grows with the user base, so it is always joined without a broadcast hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.functions.keys import (
    extract_blocked_id,
    extract_blocker_id,
    is_unambiguous_key,
    pair_key,
)
from chatwarden.operators.bloom import split_by_bloom_filter
from chatwarden.operators.changelog import RuleHistory, active_keys, is_rule_enabled
from chatwarden.operators.frames import lookup_join


def with_pair_key(messages: DataFrame) -> DataFrame:
    """Add each message's `pair_key`, which is independent of its log record key."""
    return messages.withColumn("pair_key", pair_key())


def prefilter_by_blocks(
    messages: DataFrame, block_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `pair_key` and split messages by Bloom filter into possibly blocked and never blocked."""
    ever_blocked = block_log.filter(is_rule_enabled()).select(
        F.col("record_key").alias("pair_key")
    )
    return split_by_bloom_filter(with_pair_key(messages), ever_blocked, "pair_key")


def flag_blocked_keys(df: DataFrame, block_log: DataFrame) -> DataFrame:
    """Add `is_blocked`: whether the row's `pair_key` is currently blocked."""
    active_blocks = active_keys(block_log, "pair_key").withColumn(
        "_listed", F.lit(True)
    )
    joined = lookup_join(df, active_blocks, ["pair_key"])
    return joined.withColumn("is_blocked", F.isnotnull("_listed")).drop("_listed")


def flag_blocked(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Add `pair_key` and `is_blocked` using the current rules."""
    return flag_blocked_keys(with_pair_key(messages), block_log)


def block_history(block_log: DataFrame) -> RuleHistory:
    """Return the block history of each `pair_key`."""
    return RuleHistory(block_log, "pair_key")


def flag_blocked_when_stamped(messages: DataFrame, history: RuleHistory) -> DataFrame:
    """Add `pair_key` and `is_blocked` using the rules as of each message's `record_ts`."""
    joined = history.with_active_since(with_pair_key(messages), "record_ts")
    return joined.withColumn("is_blocked", F.isnotnull("active_since")).drop(
        "active_since"
    )


def drop_blocked(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Filter out messages that match a currently active block."""
    return (
        flag_blocked(messages, block_log)
        .filter(~F.col("is_blocked"))
        .select(*messages.columns)
    )


def parse_unambiguous_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Parse keys into `blocker_id` and `blocked_id`, keeping those that name two distinct users."""
    id_columns = {
        "blocker_id": extract_blocker_id(key_col),
        "blocked_id": extract_blocked_id(key_col),
    }
    return df.filter(is_unambiguous_key(key_col)).withColumns(id_columns).drop(key_col)


def user_blocks(block_log: DataFrame) -> DataFrame:
    """Return the distinct `(blocker_id, blocked_id)` pairs of currently active blocks."""
    return parse_unambiguous_keys(active_keys(block_log, "pair_key"), "pair_key")


def count_blockers(block_log: DataFrame, user_col: str) -> DataFrame:
    """Return `(user_col, n_blockers)` for each currently blocked user."""
    by_user = user_blocks(block_log).groupBy(F.col("blocked_id").alias(user_col))
    return by_user.agg(F.count("*").alias("n_blockers"))
