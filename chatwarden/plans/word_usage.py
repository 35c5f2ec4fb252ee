"""Word list usage reports: masked spans, masking leaks and usage trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatwarden.functions import masks
from chatwarden.functions.text import is_single_word, utf16_length
from chatwarden.functions.times import MINUTE, WEEK, floor_time, add_micros, utc_day
from chatwarden.operators.blocking import drop_blocked
from chatwarden.operators.changelog import RuleHistory
from chatwarden.operators.frames import evaluate_once, lookup_join, top_per_group
from chatwarden.operators.scans import aggregate_as_of
from chatwarden.operators.wordlist import WordList
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.scratch import frees_working_tables, materialize


def _get_delivered_candidates(dataset: Dataset, word_list: WordList) -> DataFrame:
    return drop_blocked(
        word_list.suspects(dataset.read("chat_messages")), dataset.read("block_log")
    )


def _masking_steps(dataset: Dataset, word_list: WordList) -> DataFrame:
    """Return one row per delivered message and candidate `entry`, with the `gaps` around hits."""
    steps = masks.trace_masking(F.col("message_text"), "candidates")
    return _get_delivered_candidates(dataset, word_list).select("*", F.inline(steps))


def mask_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans masked by each entry in each delivered message, in UTF-16 code units."""
    dataset = Dataset(spark, data_dir)
    leading_gaps = F.slice("gaps", 1, F.size("gaps") - 1)
    hits = _masking_steps(dataset, WordList.current(dataset.read("word_log"))).select(
        "message_no",
        "entry",
        utf16_length("entry").alias("mask_length"),
        F.posexplode(leading_gaps).alias("hit_no", "gap"),
    )
    hit_window = Window.partitionBy("message_no", "entry").orderBy("hit_no")
    start = F.sum("gap").over(hit_window) + F.col("hit_no") * F.col("mask_length")
    return hits.select(
        "message_no", "entry", start.cast("int").alias("start_pos"), "mask_length"
    )


def word_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits each banned entry actually masks, to identify unused or shadowed entries."""
    dataset = Dataset(spark, data_dir)
    word_list = WordList.current(dataset.read("word_log"))
    steps = _masking_steps(dataset, word_list).withColumn("hits", F.size("gaps") - 1)
    has_hits = F.col("hits") > 0
    counts = steps.groupBy("entry").agg(
        F.sum("hits").alias("n_hits"),
        F.count_if(has_hits).alias("n_messages"),
        F.count_distinct(F.when(has_hits, F.col("sender_id"))).alias("n_senders"),
        F.sum(masks.count_matches("message_text", "entry")).alias("n_hits_alone"),
    )
    return word_list.entries.join(counts, "entry", "left").fillna(0)


def mask_overlap_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered messages in which part of a banned phrase is left unmasked.

    This happens when an overlapping entry is masked first, so the phrase no longer matches.
    """
    dataset = Dataset(spark, data_dir)
    # A single-word entry is masked fully or not at all, so only the other entries can leak.
    phrases = F.filter("candidates", lambda entry: ~is_single_word(entry))
    overlap_candidates = (
        _get_delivered_candidates(dataset, WordList.current(dataset.read("word_log")))
        .filter((F.size("candidates") > 1) & (F.size(phrases) > 0))
        .withColumn("masked_text", masks.mask_entries("message_text", "candidates"))
    )
    matched_phrases = F.filter(
        phrases, lambda entry: masks.matches("message_text", entry)
    )
    unmasked_count = masks.count_unmasked_characters(
        "message_text", "masked_text", matched_phrases
    )
    return (
        evaluate_once(overlap_candidates, "n_exposed", unmasked_count.cast("bigint"))
        .filter(F.col("n_exposed") > 0)
        .select("message_no", "masked_text", "n_exposed")
    )


def word_trends_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's `top` banned entries by message count, with their prior 7-day counts."""
    dataset = Dataset(spark, data_dir)
    day_window = Window.partitionBy("entry").orderBy(F.unix_date("record_day"))
    daily_counts = (
        WordList.current(dataset.read("word_log"))
        .matches(dataset.read("chat_messages"))
        .groupBy(utc_day("record_ts").alias("record_day"), "entry")
        .agg(F.count("*").alias("n_messages"))
        .withColumn(
            "n_week_before", F.sum("n_messages").over(day_window.rangeBetween(-7, -1))
        )
        .fillna(0)
    )
    order_by = [F.desc("n_messages"), "entry"]
    return top_per_group(daily_counts, ["record_day"], order_by, top, "rank_no").select(
        "record_day", "rank_no", "entry", "n_messages", "n_week_before"
    )


@frees_working_tables
def word_ban_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages matching an entry in the week before and the week after each of its bans.

    Weekly counts are differences of cumulative counts, which avoids joining messages to every ban.
    """
    dataset = Dataset(spark, data_dir)
    bans = materialize(RuleHistory(dataset.read("word_log"), "entry").starts(), "bans")
    # An entry's series counts the messages it matches; the null series counts all messages.
    boundaries = (
        bans.withColumn("weeks", F.explode(F.lit([-1, 0, 1]).cast("array<bigint>")))
        .withColumn("at", add_micros("starts_at", F.col("weeks") * WEEK))
        .withColumn("series", F.explode(F.array("entry", F.lit(None))))
    )
    counts = _counts_over_time(
        dataset, WordList(bans.select("entry").distinct()), boundaries
    )
    cumulative_counts = aggregate_as_of(
        boundaries, materialize(counts, "usage"), ["series"], "at", {"n": F.sum}
    )
    count_lookup = cumulative_counts.select(
        F.struct("series", "at").alias("reading"), "n"
    )

    def count_in_week(week_offset: int, matches_only: bool) -> Column:
        sign = F.when(F.col("weeks") == week_offset, -1).when(
            F.col("weeks") == week_offset + 1, 1
        )
        return F.sum(F.when(F.isnotnull("series") == matches_only, sign * F.col("n")))

    return (
        lookup_join(
            boundaries.withColumn("reading", F.struct("series", "at")),
            count_lookup,
            ["reading"],
        )
        .groupBy("entry", "starts_at")
        .agg(
            count_in_week(-1, matches_only=True).alias("n_before"),
            count_in_week(0, matches_only=True).alias("n_after"),
            count_in_week(-1, matches_only=False).alias("total_before"),
            count_in_week(0, matches_only=False).alias("total_after"),
        )
        .fillna(0)
    )


def _counts_over_time(
    dataset: Dataset, word_list: WordList, boundaries: DataFrame
) -> DataFrame:
    """Return `(series, at, n)` per minute, or per exact timestamp in minutes with a boundary."""
    boundary_minutes = boundaries.select(
        floor_time("at", MINUTE).alias("minute"), F.lit(True).alias("has_reading")
    ).distinct()
    with_matches = word_list.with_matches(
        dataset.read("chat_messages").filter(F.isnotnull("message_text"))
    )
    occurrences = with_matches.select(
        "record_ts",
        floor_time("record_ts", MINUTE).alias("minute"),
        F.explode(F.array_append("matches", F.lit(None).cast("string"))).alias(
            "series"
        ),
    )
    bucket_ts = F.when(F.col("has_reading"), F.col("record_ts")).otherwise(
        F.col("minute")
    )
    return (
        lookup_join(occurrences, boundary_minutes, ["minute"])
        .groupBy("series", bucket_ts.alias("at"))
        .agg(F.count("*").alias("n"))
    )
