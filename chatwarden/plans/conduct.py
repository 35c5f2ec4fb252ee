"""Moderator reports on sender behaviour and recipient exposure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatwarden.functions.text import normalise_text
from chatwarden.functions.times import DAY, utc_day
from chatwarden.operators.blocking import count_blockers, flag_blocked_keys
from chatwarden.operators.frames import evaluate_once, lookup_join, top_per_group
from chatwarden.operators.scans import TIME_SLICES, prefix_scan
from chatwarden.operators.verdicts import (
    BLOCKED,
    CLEAN,
    MASKED,
    Rules,
    count_outcomes,
    has_outcome,
)
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.scratch import frees_working_tables, materialize


def aggregate_sender_activity(moderated: DataFrame, *group_cols: str) -> DataFrame:
    """Count recipients and total, blocked and masked messages by non-null sender and `group_cols`."""
    return (
        moderated.filter(F.isnotnull("sender_id"))
        .groupBy("sender_id", *group_cols)
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("recipient_id").alias("n_recipients"),
            *count_outcomes(BLOCKED, MASKED),
        )
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, recipients, blocked and masked messages and current blockers per sender."""
    dataset = Dataset(spark, data_dir)
    rules = Rules.of(dataset)
    return (
        aggregate_sender_activity(
            rules.judge_when_stamped(dataset.read("chat_messages"))
        )
        .withColumn(
            "trouble_rate",
            (F.col("n_blocked") + F.col("n_masked")) / F.col("n_messages"),
        )
        .join(count_blockers(rules.block_log, "sender_id"), "sender_id", "left")
        .fillna(0)
    )


def recipient_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked and masked messages per recipient, and those only current rules would flag."""
    dataset = Dataset(spark, data_dir)
    rules = Rules.of(dataset)
    with_recipient = dataset.read("chat_messages").filter(F.isnotnull("recipient_id"))
    is_masked = F.col("masked_text") != F.col("message_text")
    messages = rules.words.mask(with_recipient).withColumn("is_masked", is_masked)
    moderated = flag_blocked_keys(rules.judge_when_stamped(messages), rules.block_log)
    flagged_sender = F.when(has_outcome(BLOCKED, MASKED), F.col("sender_id"))
    violates_current_rules = F.col("is_blocked") | F.col("is_masked")
    return moderated.groupBy("recipient_id").agg(
        F.count("*").alias("n_messages"),
        *count_outcomes(BLOCKED, MASKED),
        F.count_distinct(flagged_sender).alias("n_trouble_senders"),
        F.count_if(has_outcome(CLEAN) & violates_current_rules).alias("n_missed"),
    )


def pile_on_targets(
    spark: SparkSession, data_dir: str, min_senders: int = 3
) -> DataFrame:
    """Find days when at least `min_senders` users sent one recipient blocked or masked messages.

    They must be at least half of the recipient's senders that day, which excludes high-traffic
    accounts such as help desks. First-time senders (`is_stranger`) suggest a coordinated attack.
    """
    dataset = Dataset(spark, data_dir)
    messages = dataset.read("chat_messages").filter(
        F.col("sender_id") != F.col("recipient_id")
    )
    first_contact_day = F.min("record_day").over(
        Window.partitionBy("recipient_id", "sender_id")
    )
    is_hostile = F.col("n_hostile") > 0
    n_hostile_senders = F.col("n_hostile_senders")
    return (
        Rules.of(dataset)
        .judge_when_stamped(messages)
        .groupBy("recipient_id", "sender_id", utc_day("record_ts").alias("record_day"))
        .agg(F.count_if(has_outcome(BLOCKED, MASKED)).alias("n_hostile"))
        .withColumn("is_stranger", F.col("record_day") == first_contact_day)
        .groupBy("recipient_id", "record_day")
        .agg(
            F.count("*").alias("n_senders"),
            F.count_if(is_hostile).alias("n_hostile_senders"),
            F.count_if(is_hostile & F.col("is_stranger")).alias("n_hostile_strangers"),
            F.sum("n_hostile").alias("n_hostile_messages"),
        )
        .filter(
            (n_hostile_senders >= min_senders)
            & (2 * n_hostile_senders >= F.col("n_senders"))
        )
    )


@frees_working_tables
def repeat_offenders(spark: SparkSession, data_dir: str, strikes: int = 3) -> DataFrame:
    """Find senders with at least `strikes` masked messages in 24 hours, and when first flagged.

    Each masked message adds 1 to a running sum and subtracts it a day later, which gives a
    sliding-window count without a self-join.
    """
    dataset = Dataset(spark, data_dir)
    messages = dataset.read("chat_messages").filter(F.isnotnull("sender_id"))
    is_expiry = F.col("step") < 0
    deltas = (
        Rules.of(dataset)
        .judge_when_stamped(messages)
        .filter(has_outcome(MASKED))
        .withColumn("step", F.explode(F.lit([1, -1])))
        .withColumn(
            "micros", F.unix_micros("record_ts") + F.when(is_expiry, DAY).otherwise(0)
        )
        .groupBy("sender_id", "micros")
        .agg(F.count_if(~is_expiry).alias("n_new"), F.sum("step").alias("n_live"))
    )
    running_counts = prefix_scan(
        materialize(deltas, "strikes"),
        ["sender_id"],
        "micros",
        {"n_live": F.sum},
        TIME_SLICES,
        inclusive=True,
    )
    flagged_at = F.when(F.col("n_live") >= strikes, F.timestamp_micros("micros"))
    return (
        running_counts.groupBy("sender_id")
        .agg(
            F.sum("n_new").alias("n_strikes"),
            F.max("n_live").alias("peak_strikes"),
            F.min(flagged_at).alias("first_flagged_at"),
        )
        .filter(F.isnotnull("first_flagged_at"))
    )


def with_wording(messages: DataFrame) -> DataFrame:
    """Add the normalised text as `wording`, dropping messages that are too short to have one."""
    return evaluate_once(messages, "wording", normalise_text("message_text")).dropna(
        subset="wording"
    )


@frees_working_tables
def bulk_campaigns(
    spark: SparkSession, data_dir: str, min_recipients: int = 10
) -> DataFrame:
    """Find normalised texts sent to many recipients, with their blocked and masked counts.

    Nearly all texts are rare, so a first pass counts their hashes to find candidates. Only
    candidate messages are masked and grouped by the full normalised text.
    """
    dataset = Dataset(spark, data_dir)
    messages = with_wording(dataset.read("chat_messages")).withColumn(
        "hash", F.xxhash64("wording")
    )
    frequent_hashes = (
        messages.groupBy("hash")
        .count()
        .filter(F.col("count") >= min_recipients)
        .select("hash")
    )
    candidates = lookup_join(
        messages, materialize(frequent_hashes, "wordings"), ["hash"], "semi"
    )
    return (
        Rules.of(dataset)
        .judge(candidates)
        .groupBy("wording")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("sender_id").alias("n_senders"),
            F.count_distinct("recipient_id").alias("n_recipients"),
            *count_outcomes(BLOCKED, MASKED),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
        .filter(F.col("n_recipients") >= min_recipients)
    )


@frees_working_tables
def review_sample(
    spark: SparkSession, data_dir: str, draws: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of `draws` messages per day and outcome, with weights.

    Messages are ranked by a seeded hash of `message_no`, so storage order does not affect the sample.
    """
    dataset = Dataset(spark, data_dir)
    strata_cols = ["record_day", "outcome"]
    moderated = Rules.of(dataset).judge(dataset.read("chat_messages"))
    population = materialize(
        moderated.select(
            utc_day("record_ts").alias("record_day"), "outcome", "message_no"
        ),
        "strata",
    )
    strata_sizes = population.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_size")
    )
    order_by = [F.xxhash64(F.lit(seed), "message_no"), "message_no"]
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(draws))
    return (
        top_per_group(population, strata_cols, order_by, draws, "draw_no")
        .join(strata_sizes, strata_cols)
        .select(
            *strata_cols,
            "draw_no",
            "message_no",
            "stratum_size",
            weight.alias("weight"),
        )
    )
