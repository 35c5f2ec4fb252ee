"""Reports on user blocks, their triggers, the messages they stop and block evasion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.keys import fingerprint, normalise_key
from chatwarden.functions.times import (
    DAY,
    SECOND,
    micros_between,
    add_micros,
    utc_day,
    week_start,
)
from chatwarden.operators import blocking
from chatwarden.operators.changelog import active_keys
from chatwarden.operators.frames import lookup_join, top_per_group
from chatwarden.operators.scans import TIME_SLICES, aggregate_as_of, prefix_scan
from chatwarden.operators.verdicts import Rules
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.scratch import frees_working_tables, materialize


def user_block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outgoing, incoming and mutual blocks per user."""
    blocks = blocking.user_blocks(Dataset(spark, data_dir).read("block_log"))
    outgoing = blocks.select("blocker_id", "blocked_id", F.lit(True))
    incoming = blocks.select("blocked_id", "blocker_id", F.lit(False))
    return (
        outgoing.union(incoming)
        .toDF("user_id", "other_id", "outgoing")
        .groupBy("user_id", "other_id")
        .agg(
            F.bool_or("outgoing").alias("blocks"),
            F.bool_or(~F.col("outgoing")).alias("blocked"),
        )
        .groupBy("user_id")
        .agg(
            F.count_if("blocks").alias("n_blocking"),
            F.count_if("blocked").alias("n_blocked_by"),
            F.count_if(F.col("blocks") & F.col("blocked")).alias("n_mutual"),
        )
    )


def most_blocked_weekly(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the `top` users per week, ranked by their number of distinct new blockers."""
    block_starts = blocking.block_history(
        Dataset(spark, data_dir).read("block_log")
    ).starts()
    blocker_counts = (
        blocking.parse_unambiguous_keys(block_starts, "pair_key")
        .withColumn("week_start", week_start(utc_day("starts_at")))
        .groupBy("week_start", F.col("blocked_id").alias("user_id"))
        .agg(F.count_distinct("blocker_id").alias("n_blockers"))
    )
    order_by = [F.desc("n_blockers"), "user_id"]
    return top_per_group(
        blocker_counts, ["week_start"], order_by, top, "rank_no"
    ).select("week_start", "rank_no", "user_id", "n_blockers")


def block_stopped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and time range of blocked messages for each block period."""
    dataset = Dataset(spark, data_dir)
    history = blocking.block_history(dataset.read("block_log"))
    blocked_stats = (
        history.with_active_since(
            blocking.with_pair_key(dataset.read("chat_messages")), "record_ts"
        )
        .filter(F.isnotnull("active_since"))
        .groupBy("pair_key", F.col("active_since").alias("starts_at"))
        .agg(
            F.count("*").alias("n_stopped"),
            F.min("record_ts").alias("first_stopped_at"),
            F.max("record_ts").alias("last_stopped_at"),
        )
    )
    return (
        history.periods()
        .join(blocked_stats, ["pair_key", "starts_at"], "left")
        .fillna(0)
    )


@frees_working_tables
def block_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last message sent to the blocker before each block, with its outcome."""
    dataset = Dataset(spark, data_dir)
    rules = Rules.of(dataset)
    messages = dataset.read("chat_messages")
    block_starts = materialize(rules.past_blocks.starts(), "block-starts")
    blocked_keys = block_starts.select("pair_key").distinct()
    events = lookup_join(
        blocking.with_pair_key(messages), blocked_keys, ["pair_key"], "semi"
    ).select(
        "pair_key",
        F.col("record_ts").alias("starts_at"),
        F.struct("record_ts", "message_no").alias("trigger"),
    )
    latest = aggregate_as_of(
        block_starts, events, ["pair_key"], "starts_at", {"trigger": F.max}
    )
    triggers = materialize(
        latest.select("pair_key", "starts_at", "trigger.message_no"), "triggers"
    )
    # Filter first so that masking only runs on the few trigger messages.
    trigger_messages = messages.join(
        triggers.select("message_no").distinct(), "message_no", "semi"
    )
    moderated = rules.judge_when_stamped(trigger_messages)
    details = moderated.select("message_no", "message_text", "outcome", "record_ts")
    return lookup_join(triggers, details, ["message_no"]).select(
        "pair_key",
        "starts_at",
        "message_no",
        F.col("message_text").alias("original_text"),
        "outcome",
        micros_between("record_ts", "starts_at").alias("lead_micros"),
    )


def block_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages within one second of a block or unblock, a race condition in a live run."""
    dataset = Dataset(spark, data_dir)
    history = blocking.block_history(dataset.read("block_log"))
    change_sec = F.unix_seconds("changed_at")
    change_buckets = history.changes().select(
        "pair_key",
        F.explode(F.array(change_sec - 1, change_sec, change_sec + 1)).alias("second"),
    )
    messages = blocking.with_pair_key(dataset.read("chat_messages")).withColumn(
        "second", F.unix_seconds("record_ts")
    )
    offsets = {"blocked_before": -SECOND, "blocked_on_time": 0, "blocked_after": SECOND}
    probes = (
        lookup_join(messages, change_buckets.distinct(), ["pair_key", "second"], "semi")
        .withColumn("offset", F.explode(F.lit(list(offsets.values()))))
        .withColumn("asked_at", add_micros("record_ts", F.col("offset")))
    )
    blocked_flags = [
        F.bool_or((F.col("offset") == offset) & F.isnotnull("active_since")).alias(name)
        for name, offset in offsets.items()
    ]
    return (
        history.with_active_since(probes, "asked_at")
        .groupBy("message_no", "pair_key")
        .agg(*blocked_flags)
        .filter(F.least(*offsets) != F.greatest(*offsets))
    )


def block_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unblocked messages that match a block rule after normalising case and whitespace."""
    dataset = Dataset(spark, data_dir)
    block_log = dataset.read("block_log")
    normalised_rules = (
        active_keys(block_log, "rule_key")
        .groupBy(normalise_key("rule_key").alias("loose"))
        .agg(F.min("rule_key").alias("rule_key"), F.count("*").alias("n_rules"))
    )
    messages = blocking.with_pair_key(dataset.read("chat_messages"))
    candidates = lookup_join(
        messages.withColumn("loose", normalise_key("pair_key")),
        normalised_rules,
        ["loose"],
        "inner",
    )
    return (
        blocking.flag_blocked_keys(candidates, block_log)
        .filter(~F.col("is_blocked"))
        .select("message_no", "pair_key", "rule_key", "n_rules")
    )


@frees_working_tables
def block_evasion(
    spark: SparkSession, data_dir: str, min_length: int = 10
) -> DataFrame:
    """Find blocked texts that reached the same recipient from another account within a day.

    Each message is matched to the latest preceding blocked duplicate or, if that has the same
    sender, to the last one before the sender changed. Both come from running maxima, which avoids
    a self-join on the message text.
    """
    dataset = Dataset(spark, data_dir)
    keys = ["recipient_id", "text_id"]
    messages = (
        dataset.read("chat_messages")
        .dropna(subset=["sender_id", "recipient_id"])
        .filter(F.length("message_text") >= min_length)
        .withColumn("text_id", fingerprint("message_text"))
    )
    history = blocking.block_history(dataset.read("block_log"))
    flagged = blocking.flag_blocked_when_stamped(messages, history)
    attempts = materialize(
        flagged.select(*keys, "record_ts", "message_no", "sender_id", "is_blocked"),
        "attempts",
    )
    blocked = attempts.filter("is_blocked")
    delivered = lookup_join(
        attempts.filter(~F.col("is_blocked")),
        blocked.select(*keys).distinct(),
        keys,
        "semi",
    )
    aggs = {"attempt": F.max, "handover": F.max}
    latest_blocked = aggregate_as_of(
        delivered,
        _add_attempts_and_sender_changes(blocked, keys),
        keys,
        "record_ts",
        aggs,
    )
    from_other_sender = F.col("attempt.sender_id") != F.col("sender_id")
    prior_attempt = F.when(from_other_sender, F.col("attempt")).otherwise(
        F.col("handover")
    )
    return (
        lookup_join(delivered, latest_blocked, [*keys, "record_ts"], "inner")
        .filter(micros_between(prior_attempt["record_ts"], "record_ts") <= DAY)
        .select(
            "message_no",
            "sender_id",
            "recipient_id",
            prior_attempt["message_no"].alias("blocked_message_no"),
            prior_attempt["sender_id"].alias("blocked_sender_id"),
        )
    )


def _add_attempts_and_sender_changes(blocked: DataFrame, keys: list[str]) -> DataFrame:
    """Add an `attempt` struct and, where the sender changes, the previous attempt as `handover`."""
    attempt = F.struct("record_ts", "message_no", "sender_id")
    deduped = (
        blocked.groupBy(*keys, "record_ts", "sender_id")
        .agg(F.max("message_no").alias("message_no"))
        .withColumn("micros", F.unix_micros("record_ts"))
        .withColumns({"attempt": attempt, "previous": attempt})
    )
    lagged = prefix_scan(
        deduped, keys, "micros", {"previous": F.max}, TIME_SLICES, ["message_no"]
    )
    prev_sender_attempt = F.when(
        F.col("previous.sender_id") != F.col("sender_id"), F.col("previous")
    )
    return lagged.withColumn("handover", prev_sender_attempt)


def pair_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys shared by different user pairs, where a block would affect the wrong users."""
    dataset = Dataset(spark, data_dir)
    # A key is ambiguous only if an id is null, is the string `null` or contains a colon.
    is_ambiguous = F.exists(
        F.array("recipient_id", "sender_id"),
        lambda user_id: user_id.isNull() | (user_id == "null") | user_id.contains(":"),
    )
    pairs = (
        dataset.read("chat_messages")
        .filter(is_ambiguous)
        .groupBy("recipient_id", "sender_id")
        .count()
    )
    collisions = (
        blocking.with_pair_key(pairs)
        .groupBy("pair_key")
        .agg(F.count("*").alias("n_pairs"), F.sum("count").alias("n_messages"))
        .filter(F.col("n_pairs") > 1)
    )
    return blocking.flag_blocked_keys(collisions, dataset.read("block_log"))
