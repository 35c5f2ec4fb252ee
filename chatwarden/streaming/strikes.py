"""Alerts on senders whose messages are blocked or masked several times in a row.

A stateful operator would route all of a sender's messages through one task. Instead, a sliced
prefix scan splits each micro-batch into streaks, and only the start of each open streak is kept
as state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from chatwarden.operators.frames import top_per_group
from chatwarden.operators.scans import OFFSET_SLICES, prefix_scan
from chatwarden.operators.verdicts import CLEAN, NO_TEXT, has_outcome
from chatwarden.sources.inputs import Dataset, stream_table
from chatwarden.sources.outputs import AppendTable, MergedTable
from chatwarden.sources.schemas import BIGINT, CHAT_MESSAGES, STRING, schema_of
from chatwarden.sources.scratch import temporary_table
from chatwarden.streaming.live_rules import LiveRules
from chatwarden.streaming.playback import Playback, TrialRun
from chatwarden.streaming.runner import StreamRunner

ALERT_THRESHOLD = 3

ALERTS = schema_of(message_no=BIGINT, sender_id=STRING, first_message_no=BIGINT)

# `reset_by` is the clean message before the streak, if any; `strikes` are its first messages.
STREAKS = schema_of(sender_id=STRING, reset_by=BIGINT, strikes=ArrayType(BIGINT))


def strike_alerts_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the alerts table under the job's output location."""
    return AppendTable(spark, f"{output}/alerts", ALERTS)


def start_strike_alerts(
    spark: SparkSession,
    chat_messages: str,
    block_log: str,
    word_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert when a sender's third message in a row is blocked or masked.

    Messages must arrive in `message_no` order. A clean message ends a streak; there is no timeout.
    """
    alerts = strike_alerts_table(spark, output)
    rules = LiveRules(spark, block_log, word_log)
    open_streaks = MergedTable(spark, f"{output}/streaks", STREAKS, _get_latest_streaks)

    def process_events(batch_id: int, events: DataFrame) -> None:
        senders = events.select("sender_id").distinct()
        state = open_streaks.stored_rows(as_of=batch_id - 1).join(
            senders, "sender_id", "semi"
        )
        with temporary_table(
            _update_streaks(_get_latest_streaks(state), events), "streaks"
        ) as streaks:
            alerts.append(batch_id, _build_alerts(streaks))
            open_streaks.merge(batch_id, streaks)

    def process_batch(batch_id: int, messages: DataFrame) -> None:
        with rules.judge(messages) as verdicts, temporary_table(
            _filter_streak_events(verdicts), "new"
        ) as events:
            process_events(batch_id, events)

    messages = stream_table(spark, chat_messages, CHAT_MESSAGES, split_backlog=False)
    runner = StreamRunner(spark, output, progress, interval)
    return runner.on_each_batch(messages.dropna(subset="sender_id"), process_batch)


def _filter_streak_events(verdicts: DataFrame) -> DataFrame:
    """Return the messages that extend or end a streak."""
    with_text = verdicts.filter(~has_outcome(NO_TEXT))
    return with_text.select(
        "sender_id", "message_no", has_outcome(CLEAN).alias("is_clean")
    )


def _update_streaks(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return the streaks that `events` continue or start.

    `has_grown` is true if a new message is among a streak's first `ALERT_THRESHOLD` strikes.
    """
    message_no = F.col("message_no")
    is_strike = ~F.col("is_clean")
    stored_message_nos = F.array_compact(F.array_append("strikes", F.col("reset_by")))
    messages = (
        state.withColumn("message_no", F.explode(stored_message_nos))
        .select(
            "sender_id",
            message_no,
            message_no.eqNullSafe(F.col("reset_by")),
            F.lit(False),
        )
        .union(events.withColumn("is_new", F.lit(True)))
        .toDF("sender_id", "message_no", "is_clean", "is_new")
        .withColumn("reset_by", F.when(~is_strike, message_no))
    )
    streak_messages = prefix_scan(
        messages,
        ["sender_id"],
        "message_no",
        {"reset_by": F.max},
        OFFSET_SLICES,
        inclusive=True,
    )
    streak_keys = ["sender_id", "reset_by"]
    return (
        top_per_group(
            streak_messages,
            [*streak_keys, "is_clean"],
            [message_no],
            ALERT_THRESHOLD,
            "place",
        )
        .groupBy(*streak_keys)
        .agg(
            F.sort_array(F.collect_list(F.when(is_strike, message_no))).alias(
                "strikes"
            ),
            F.bool_or(is_strike & F.col("is_new")).alias("has_grown"),
        )
    )


def _build_alerts(streaks: DataFrame) -> DataFrame:
    return streaks.filter(
        F.col("has_grown") & (F.size("strikes") == ALERT_THRESHOLD)
    ).select(
        F.array_max("strikes").alias("message_no"),
        "sender_id",
        F.array_min("strikes").alias("first_message_no"),
    )


def _get_latest_streaks(streaks: DataFrame) -> DataFrame:
    latest = F.max(F.struct("reset_by", "strikes"))
    return (
        streaks.groupBy("sender_id")
        .agg(latest.alias("last"))
        .select("sender_id", "last.*")
    )


def sender_strikes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages, restarting halfway, and return the three-strike alerts."""
    dataset = Dataset(spark, data_dir)
    messages = Playback.in_halves(dataset.read("chat_messages"), F.col("message_no"))
    output = TrialRun.named(spark, "strikes").play(
        start_strike_alerts, messages, *dataset.paths("block_log", "word_log")
    )
    return strike_alerts_table(spark, output).read()
