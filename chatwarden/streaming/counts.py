"""Streaming windowed counts. Counts are exact, and late rows are never dropped by default."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chatwarden.functions.times import HOUR, floor_time, micros_between
from chatwarden.operators.records import decode_messages, decode_orders
from chatwarden.sources.inputs import Dataset, stream_log, stream_table
from chatwarden.sources.outputs import MergedTable
from chatwarden.sources.schemas import (
    BIGINT,
    CHAT_MESSAGES,
    STRING,
    TIMESTAMP,
    schema_of,
)
from chatwarden.streaming.live_rules import LiveRules
from chatwarden.streaming.playback import Playback, TrialRun
from chatwarden.streaming.runner import StreamRunner, with_optional_watermark

OUTCOME_COUNTS = schema_of(hour_start=TIMESTAMP, outcome=STRING, n_messages=BIGINT)
SENDER_WINDOWS = schema_of(
    sender_id=STRING, window_start=TIMESTAMP, n_messages=BIGINT, n_recipients=BIGINT
)
ORDER_RATES = schema_of(
    hour_start=TIMESTAMP, n_records=BIGINT, n_orders=BIGINT, max_delay_micros=BIGINT
)


def _build_counts_table(
    spark: SparkSession,
    output: str,
    schema: StructType,
    keys: Sequence[str],
    sum_col: str,
) -> MergedTable:
    """Build a table that merges batches by key, summing `sum_col` and taking the max of the rest."""

    def merge_counts(df: DataFrame) -> DataFrame:
        value_cols = [name for name in schema.names if name not in keys]
        return df.groupBy(*keys).agg(
            *(
                (F.sum if name == sum_col else F.max)(name).alias(name)
                for name in value_cols
            )
        )

    return MergedTable(spark, output, schema, merge_counts)


def outcome_counts_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the output table of `start_outcome_counts`."""
    return _build_counts_table(
        spark, output, OUTCOME_COUNTS, ["hour_start", "outcome"], "n_messages"
    )


def sender_windows_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the output table of `start_sender_windows`."""
    keys = ["sender_id", "window_start"]
    return _build_counts_table(spark, output, SENDER_WINDOWS, keys, "n_recipients")


def order_rates_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the output table of `start_order_rates`."""
    return _build_counts_table(spark, output, ORDER_RATES, ["hour_start"], "n_orders")


def _totals_and_distinct_increments(
    stream: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    item: str,
    new_items: str,
) -> DataFrame:
    """Emit running `totals` per group, and a 1 in `new_items` for each new distinct `item`.

    Streaming aggregations do not support exact distinct counts, and a set per group would grow
    without bound. Instead, each item gets its own state row and counts as new while it has appeared
    in only one micro-batch. Unlike `dropDuplicates`, this combines duplicates before the shuffle.
    """
    is_total = F.grouping(item) == 1
    is_new = F.isnotnull(item) & (F.min("batch_time") == F.max("batch_time"))
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupingSets([keys, [*keys, item]], *keys, item)
        .agg(
            *(F.when(is_total, total).alias(name) for name, total in totals.items()),
            is_new.cast("bigint").alias(new_items),
        )
    )


def start_outcome_counts(
    spark: SparkSession,
    message_log: str,
    block_log: str,
    word_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count messages in the message log by moderation outcome and hour of `sent_at`."""
    table = outcome_counts_table(spark, output)
    rules = LiveRules(spark, block_log, word_log)
    count_cols = {
        "hour_start": floor_time("sent_at", HOUR),
        "n_messages": F.lit(1).cast("bigint"),
    }

    def count_outcomes(batch_no: int, messages: DataFrame) -> None:
        with rules.judge(messages) as verdicts_df:
            table.merge(batch_no, verdicts_df.withColumns(count_cols))

    messages = decode_messages(stream_log(spark, message_log)).filter(
        F.isnotnull("sent_at")
    )
    return StreamRunner(spark, output, progress, interval).on_each_batch(
        messages, count_outcomes
    )


def moderation_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log with a restart halfway, and return hourly counts per outcome."""
    dataset = Dataset(spark, data_dir)
    messages = Playback.in_halves(dataset.read("message_log"), F.col("log_offset"))
    output = TrialRun.named(spark, "outcome-counts").play(
        start_outcome_counts, messages, *dataset.paths("block_log", "word_log")
    )
    return outcome_counts_table(spark, output).read()


def start_sender_windows(
    spark: SparkSession,
    chat_messages: str,
    output: str,
    progress: str,
    interval: str | None = None,
    keep_state: str | None = None,
) -> StreamingQuery:
    """Count messages and distinct recipients per sender in ten-minute windows sliding by five.

    `keep_state` sets a watermark delay, such as `"30 days"`. Late rows for older windows are dropped.
    """
    messages = (
        stream_table(spark, chat_messages, CHAT_MESSAGES)
        .filter(F.isnotnull("sender_id"))
        .withColumn(
            "window_start", F.window("record_ts", "10 minutes", "5 minutes")["start"]
        )
    )
    updates = _totals_and_distinct_increments(
        with_optional_watermark(messages, "window_start", keep_state),
        keys=["sender_id", "window_start"],
        totals={"n_messages": F.count("*")},
        item="recipient_id",
        new_items="n_recipients",
    )
    runner = StreamRunner(spark, output, progress, interval)
    return runner.on_each_update(updates, sender_windows_table(spark, output).merge)


def sender_flood_stream(
    spark: SparkSession, data_dir: str, min_messages: int = 15
) -> DataFrame:
    """Return the sliding ten-minute windows in which a sender sent at least `min_messages`."""
    chat_messages = Dataset(spark, data_dir).path("chat_messages")
    output = TrialRun.named(spark, "floods").play(start_sender_windows, chat_messages)
    return (
        sender_windows_table(spark, output)
        .read()
        .filter(F.col("n_messages") >= min_messages)
    )


def start_order_rates(
    spark: SparkSession,
    order_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Compute record count, distinct order count and maximum publish delay by hour of creation."""
    orders = (
        decode_orders(stream_log(spark, order_log))
        .filter(F.isnotnull("created_at"))
        .withColumn("hour_start", floor_time("created_at", HOUR))
    )
    updates = _totals_and_distinct_increments(
        orders,
        keys=["hour_start"],
        totals={
            "n_records": F.count("*"),
            "max_delay_micros": F.max(micros_between("created_at", "record_ts")),
        },
        item="order_id",
        new_items="n_orders",
    )
    runner = StreamRunner(spark, output, progress, interval)
    return runner.on_each_update(updates, order_rates_table(spark, output).merge)


def order_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log and return hourly counts of distinct orders and total records."""
    order_log = Dataset(spark, data_dir).path("order_log")
    output = TrialRun.named(spark, "order-rates").play(start_order_rates, order_log)
    return order_rates_table(spark, output).read()
