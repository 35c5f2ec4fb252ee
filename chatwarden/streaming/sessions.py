"""Sessionize the message stream into conversations between pairs of users.

Spark's `session_window` either drops late rows or re-emits every session in every micro-batch.
This job upserts sessions instead: each message starts as its own session, and sessions within the
session gap are merged, so a late message can bridge two stored sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatwarden.functions.times import MINUTE, floor_time, micros_between
from chatwarden.operators.verdicts import BLOCKED, MASKED, has_outcome
from chatwarden.sources.inputs import Dataset, stream_table
from chatwarden.sources.outputs import MergedTable
from chatwarden.sources.schemas import (
    BIGINT,
    CHAT_MESSAGES,
    STRING,
    TIMESTAMP,
    schema_of,
)
from chatwarden.streaming.live_rules import LiveRules
from chatwarden.streaming.playback import TrialRun
from chatwarden.streaming.runner import StreamRunner

SESSION_GAP = 30 * MINUTE

SESSIONS = schema_of(
    user_a=STRING,
    user_b=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    n_messages=BIGINT,
    n_blocked=BIGINT,
    n_masked=BIGINT,
)

_PARTICIPANT_COLUMNS = ["sender_id", "recipient_id"]
_USER_PAIR_COLUMNS = ["user_a", "user_b"]


def _to_single_message_sessions(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(
        F.least(*_PARTICIPANT_COLUMNS).alias("user_a"),
        F.greatest(*_PARTICIPANT_COLUMNS).alias("user_b"),
        F.col("record_ts").alias("first_ts"),
        F.col("record_ts").alias("last_ts"),
        F.lit(1).cast("bigint").alias("n_messages"),
        has_outcome(BLOCKED).cast("bigint").alias("n_blocked"),
        has_outcome(MASKED).cast("bigint").alias("n_masked"),
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user pair's sessions that overlap or are at most `SESSION_GAP` apart.

    Sessions that start in the same 30-minute bucket always merge, so they are pre-aggregated.
    This limits the window input to 48 rows per day, even for the busiest pair.
    """
    aggregations = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in ("n_messages", "n_blocked", "n_masked")),
    ]
    pair_window = Window.partitionBy(*_USER_PAIR_COLUMNS).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(*_USER_PAIR_COLUMNS, floor_time("first_ts", SESSION_GAP))
        .agg(*aggregations)
        .withColumn(
            "follows_break", micros_between(previous_end, "first_ts") > SESSION_GAP
        )
        .withColumn("session_no", F.count_if("follows_break").over(pair_window))
        .groupBy(*_USER_PAIR_COLUMNS, "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )


def session_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the sessions table at the job's output location."""
    return MergedTable(spark, output, SESSIONS, merge_sessions)


def start_sessions(
    spark: SparkSession,
    chat_messages: str,
    block_log: str,
    word_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts sessions with their blocked and masked message counts."""
    table = session_table(spark, output)
    rules = LiveRules(spark, block_log, word_log)

    def upsert_sessions(batch_id: int, messages: DataFrame) -> None:
        with rules.judge(messages) as verdicts:
            table.merge(batch_id, _to_single_message_sessions(verdicts))

    messages = stream_table(spark, chat_messages, CHAT_MESSAGES).dropna(
        subset=_PARTICIPANT_COLUMNS
    )
    return StreamRunner(spark, output, progress, interval).on_each_batch(
        messages, upsert_sessions
    )


def chat_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages as a stream and return the sessions of each user pair."""
    inputs = Dataset(spark, data_dir).paths("chat_messages", "block_log", "word_log")
    output = TrialRun.named(spark, "sessions").play(start_sessions, *inputs)
    return session_table(spark, output).read()
