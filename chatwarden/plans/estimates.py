"""Approximate reports built on bounded-size sketches with documented error bounds."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.text import tokens
from chatwarden.functions.times import micros_between, utc_day, week_start
from chatwarden.operators import bloom
from chatwarden.operators.blocking import flag_blocked, flag_blocked_keys, with_pair_key
from chatwarden.operators.changelog import active_keys
from chatwarden.operators.verdicts import Rules
from chatwarden.operators.wordlist import WordList
from chatwarden.sources.inputs import Dataset, read_log, read_table
from chatwarden.sources.outputs import replace_tables
from chatwarden.sources.schemas import CHAT_MESSAGES
from chatwarden.sources.scratch import new_scratch_path, temporary_table

# 2^14 HyperLogLog registers take at most 16 KiB and have a standard error of 0.8%.
_HLL_PRECISION = 14
_AUDIENCES = {"senders": "sender_id", "recipients": "recipient_id", "pairs": "pair_key"}

# The quantile rank error is at most 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000

# Number of intermediate groups that per-task token sketches are merged into before the final merge.
_SKETCH_MERGE_GROUPS = 256


def summarise_audiences(
    spark: SparkSession, chat_messages: str, block_log: str, word_log: str, output: str
) -> DataFrame:
    """Write mergeable sender, recipient and pair sketches by day and outcome to `<output>/daily`."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the ids first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
        )

    messages = read_table(spark, chat_messages, CHAT_MESSAGES)
    daily_sketches = (
        Rules.read(spark, block_log, word_log)
        .judge(messages)
        .groupBy(utc_day("record_ts").alias("record_day"), "outcome")
        .agg(
            F.count("*").alias("n_messages"),
            *(
                build_hll_sketch(column).alias(name)
                for name, column in _AUDIENCES.items()
            ),
        )
    )
    return replace_tables(output, daily=daily_sketches)


def roll_up_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly and overall distinct count estimates."""
    periods = F.array(week_start("record_day").cast("string"), F.lit("all"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"est_{name}")
        for name in _AUDIENCES
    ]
    return (
        daily_sketches.withColumn("span", F.explode(periods))
        .groupBy("span", "outcome")
        .agg(F.sum("n_messages").alias("n_messages"), *estimates)
    )


def audience_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders, recipients and pairs per outcome, by week and overall."""
    input_paths = Dataset(spark, data_dir).paths(
        "chat_messages", "block_log", "word_log"
    )
    daily_sketches = summarise_audiences(
        spark, *input_paths, new_scratch_path(spark, "audiences")
    )
    return roll_up_distinct_counts(daily_sketches)


def arrival_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency between sending a message and its arrival."""
    delay = micros_between("sent_at", "record_ts")
    probabilities = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}
    quantiles = F.percentile_approx(
        delay, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    # Clamp to the observed range: the sketch stores doubles, which can round centuries-long delays.
    estimates = [
        F.greatest(F.min(delay), F.least(quantiles[index], F.max(delay))).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return (
        Dataset(spark, data_dir)
        .read("chat_messages")
        .filter(F.isnotnull("sent_at"))
        .groupBy(utc_day("record_ts").alias("record_day"))
        .agg(
            F.count("*").alias("n_messages"),
            *estimates,
            F.max(delay).alias("max_micros"),
        )
    )


def frequent_tokens(messages: DataFrame, min_share: float) -> DataFrame:
    """Return `(token, est_uses)` for every token with at least `min_share` of all occurrences.

    A frequent-items sketch avoids shuffling the vocabulary. It never underestimates a count, and
    overestimates by less than a third of the threshold.
    """
    max_tracked = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    merged = (
        messages.select(F.explode(tokens("message_text")).alias("token"))
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {max_tracked})").alias("sketch"),
            F.count("*").alias("n_uses"),
        )
        # Grouping by a constant returns no rows on empty input, where a global aggregate would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("n_uses").alias("n_uses"),
        )
    )
    return (
        merged.select(
            "n_uses", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") / F.col("n_uses") >= min_share)
        .select(F.col("item").alias("token"), F.col("count").alias("est_uses"))
    )


def blocked_tokens_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.0005
) -> DataFrame:
    """Find the most frequent tokens in blocked messages and flag those already banned."""
    dataset = Dataset(spark, data_dir)
    blocked = flag_blocked(
        dataset.read("chat_messages"), dataset.read("block_log")
    ).filter("is_blocked")
    banned_tokens = WordList.current(dataset.read("word_log")).listed_tokens()
    return (
        frequent_tokens(blocked, min_share)
        .join(banned_tokens.withColumn("is_banned", F.lit(True)), "token", "left")
        .fillna(False)
    )


def build_block_prefilter(
    spark: SparkSession, block_log: str, output: str
) -> DataFrame:
    """Write a Bloom filter of the active blocks (two bytes per key) to `<output>/prefilter`."""
    with temporary_table(
        active_keys(read_log(spark, block_log), "pair_key"), "blocks"
    ) as blocks:
        return replace_tables(output, prefilter=bloom.build_filter(blocks, "pair_key"))


def block_prefilter_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact block status and the Bloom filter result for every pair with messages."""
    dataset = Dataset(spark, data_dir)
    bloom_filter = build_block_prefilter(
        spark, dataset.path("block_log"), new_scratch_path(spark, "bloom")
    )
    pairs = (
        with_pair_key(dataset.read("chat_messages"))
        .groupBy("pair_key")
        .agg(F.count("*").alias("n_messages"))
    )
    flagged_pairs = flag_blocked_keys(pairs, dataset.read("block_log"))
    return bloom.flag_possible_members(
        flagged_pairs, "pair_key", bloom_filter, "maybe_blocked"
    )
