"""Build the user contact graph from messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.operators.frames import lookup_join, hint_shuffle_join


def distinct_users(messages: DataFrame) -> DataFrame:
    """Return the distinct non-null sender and recipient IDs as `node`."""
    user_ids = messages.select(
        F.explode(F.array("sender_id", "recipient_id")).alias("node")
    )
    return user_ids.dropna().distinct()


def mutual_contacts(messages: DataFrame) -> DataFrame:
    """Return bidirectional `(node, neighbour)` edges for users who have messaged each other."""
    return _to_bidirectional_edges(_user_pairs(messages).filter("is_mutual"))


def weighted_edges(messages: DataFrame) -> DataFrame:
    """Return bidirectional `(node, neighbour, weight)` edges for user pairs with any message.

    Mutual edges have weight 1. The weight of a one-way edge decreases with the sender's number of
    unanswered contacts, so a bulk sender is only weakly connected to each recipient.
    """
    pairs = _user_pairs(messages)
    fan_out = pairs.groupBy("writer").agg(
        F.count_if(~F.col("is_mutual")).alias("n_unanswered")
    )
    weight = F.when(F.col("is_mutual"), 1.0).otherwise(
        1 / F.sqrt(1 + F.col("n_unanswered"))
    )
    weighted = lookup_join(pairs, hint_shuffle_join(fan_out), ["writer"]).withColumn(
        "weight", weight
    )
    return _to_bidirectional_edges(weighted, "weight")


def _user_pairs(messages: DataFrame) -> DataFrame:
    """Return each unordered pair of distinct users, with `is_mutual` and one sender as `writer`."""
    endpoint_cols = ("sender_id", "recipient_id")
    sender_is_low = F.col("sender_id") < F.col("recipient_id")
    low_sent = F.bool_or(sender_is_low)
    high_sent = F.bool_or(~sender_is_low)
    return (
        messages.filter(F.col("sender_id") != F.col("recipient_id"))
        .withColumns(
            {"low": F.least(*endpoint_cols), "high": F.greatest(*endpoint_cols)}
        )
        .groupBy("low", "high")
        .agg(
            (low_sent & high_sent).alias("is_mutual"),
            F.when(low_sent, F.col("low")).otherwise(F.col("high")).alias("writer"),
        )
    )


def _to_bidirectional_edges(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    directions = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in (("low", "high"), ("high", "low"))
    ]
    return pairs.select(F.inline(F.array(*directions)), *extra_cols)
