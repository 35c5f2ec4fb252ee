"""Reports on the sender-recipient messaging graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.keys import fingerprint, pair_key
from chatwarden.operators.blocking import count_blockers, flag_blocked_keys
from chatwarden.operators.communities import find_communities
from chatwarden.operators.contacts import (
    mutual_contacts,
    distinct_users,
    weighted_edges,
)
from chatwarden.operators.frames import lookup_join, hint_shuffle_join
from chatwarden.operators.graphs import connected_components, nearest_sources
from chatwarden.operators.pagerank import page_rank
from chatwarden.operators.verdicts import BLOCKED, MASKED, Rules, count_outcomes
from chatwarden.plans.conduct import with_wording
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.scratch import frees_working_tables, materialize

# Smoothing prior: each community is scored as if it had also sent this many messages at the global
# violation rate, so that a single violation does not rank a tiny community first.
_PRIOR_MESSAGES = 20


@frees_working_tables
def spam_rings(
    spark: SparkSession, data_dir: str, min_recipients: int = 5
) -> DataFrame:
    """Find connected components of accounts linked by mass-mailing the same wording."""
    messages = (
        Dataset(spark, data_dir).read("chat_messages").filter(F.isnotnull("sender_id"))
    )
    mailings = materialize(
        with_wording(messages)
        .groupBy("sender_id", fingerprint("wording").alias("wording_id"))
        .agg(F.count_distinct("recipient_id").alias("n_recipients"))
        .filter(F.col("n_recipients") >= min_recipients),
        "mailings",
    )
    # Linking each sender to the wording's lowest sender id connects them without a pairwise join.
    first_mailers = mailings.groupBy("wording_id").agg(
        F.min("sender_id").alias("first_mailer")
    )
    edges = lookup_join(mailings, first_mailers, ["wording_id"]).select(
        "sender_id", "first_mailer"
    )
    rings = connected_components(edges).toDF("sender_id", "ring_id")
    ring_sizes = rings.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return lookup_join(rings, ring_sizes, ["ring_id"])


@frees_working_tables
def sender_trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's trust with PageRank, excluding pairs blocked in either direction."""
    data = Dataset(spark, data_dir)
    pairs = materialize(
        data.read("chat_messages").select("sender_id", "recipient_id").distinct(),
        "pairs",
    )
    bidirectional_keys = F.array(
        pair_key(), pair_key(recipient="sender_id", sender="recipient_id")
    )
    keyed_pairs = pairs.filter(F.col("sender_id") != F.col("recipient_id")).withColumn(
        "pair_key", F.explode(bidirectional_keys)
    )
    edges = (
        flag_blocked_keys(keyed_pairs, data.read("block_log"))
        .groupBy(
            F.col("sender_id").alias("node"), F.col("recipient_id").alias("target")
        )
        .agg(F.bool_or("is_blocked").alias("is_blocked"))
        .filter(~F.col("is_blocked"))
    )
    return page_rank(distinct_users(pairs), edges).toDF("user_id", "trust")


def offender_distance(
    spark: SparkSession, data_dir: str, min_blockers: int = 5, buckets: int = 32
) -> DataFrame:
    """Find each user's nearest widely blocked account and its hop count over mutual contacts."""
    data = Dataset(spark, data_dir)
    offenders = count_blockers(data.read("block_log"), "node").filter(
        F.col("n_blockers") >= min_blockers
    )
    contacts = mutual_contacts(data.read("chat_messages"))
    return nearest_sources(contacts, offenders, buckets).toDF(
        "user_id", "hops", "nearest_offender"
    )


@frees_working_tables
def chat_communities(
    spark: SparkSession, data_dir: str, density: float = 0.03, tolerance: float = 0.02
) -> DataFrame:
    """Return each user's chat community with its blocking and masking statistics.

    A community's id is its smallest user id, and a higher `density` gives tighter communities. The
    statistics cover messages sent by members, the share sent within the community, and active
    blocks against members. `trouble_lift` is the smoothed rate of blocked or masked messages over
    the global rate. Detection stops when the remaining gain is at most `tolerance` of the total
    edge weight.
    """
    data = Dataset(spark, data_dir)
    rules = Rules.of(data)
    pairs = materialize(
        rules.judge(data.read("chat_messages"))
        .groupBy("sender_id", "recipient_id")
        .agg(F.count("*").alias("n_messages"), *count_outcomes(BLOCKED, MASKED)),
        "pairs",
    )
    communities = find_communities(weighted_edges(pairs), density, tolerance)
    members = materialize(
        distinct_users(pairs)
        .join(hint_shuffle_join(communities), "node", "left")
        .select("node", F.coalesce("community", "node").alias("community")),
        "members",
    )
    community_stats = _compute_community_stats(members, pairs, rules.block_log)
    return (
        lookup_join(members, hint_shuffle_join(community_stats), ["community"])
        .withColumnRenamed("node", "user_id")
        .drop("community")
    )


def _count_member_messages(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count total, blocked, masked and intra-community messages per sender `node`."""
    for role in ("sender", "recipient"):
        labels = members.toDF(f"{role}_id", f"{role}_community")
        pairs = lookup_join(pairs, hint_shuffle_join(labels), [f"{role}_id"])
    is_internal = F.col("sender_community") == F.col("recipient_community")
    return pairs.groupBy(F.col("sender_id").alias("node")).agg(
        *(F.sum(name).alias(name) for name in ("n_messages", "n_blocked", "n_masked")),
        F.sum(F.when(is_internal, F.col("n_messages"))).alias("n_internal"),
    )


def _compute_community_stats(
    members: DataFrame, pairs: DataFrame, block_log: DataFrame
) -> DataFrame:
    n_violations = F.sum("n_blocked") + F.sum("n_masked")
    n_messages = F.sum("n_messages")
    global_rate = F.lit(pairs.agg(F.zeroifnull(n_violations / n_messages)).first()[0])
    smoothed_rate = (n_violations + _PRIOR_MESSAGES * global_rate) / (
        n_messages + _PRIOR_MESSAGES
    )
    return (
        members.join(
            hint_shuffle_join(_count_member_messages(members, pairs)), "node", "left"
        )
        .join(hint_shuffle_join(count_blockers(block_log, "node")), "node", "left")
        .fillna(0)
        .groupBy("community")
        .agg(
            F.min("node").alias("community_id"),
            F.count("*").alias("community_size"),
            n_messages.alias("community_messages"),
            F.try_divide(F.sum("n_internal"), n_messages).alias("internal_share"),
            F.sum("n_blockers").alias("community_blocks"),
            F.try_divide(F.sum("n_blocked"), n_messages).alias("blocked_share"),
            F.try_divide(F.sum("n_masked"), n_messages).alias("masked_share"),
            F.try_divide(smoothed_rate, global_rate).alias("trouble_lift"),
        )
    )
