"""Streaming moderation job that reads the raw message log and writes the delivered log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from chatwarden.operators import verdicts
from chatwarden.operators.publishing import Destination
from chatwarden.operators.records import decode_messages
from chatwarden.sources import topics
from chatwarden.sources.inputs import Dataset, read_table, stream_log
from chatwarden.sources.outputs import AppendTable, run_concurrently
from chatwarden.sources.schemas import (
    BIGINT,
    LOG,
    QUARANTINE,
    RULE_LOGS,
    STRING,
    schema_of,
)
from chatwarden.streaming.live_rules import LiveRules
from chatwarden.streaming.playback import Playback, TrialRun, batch_index_by_time
from chatwarden.streaming.runner import StreamRunner

WEEKLY_CUTS = ("2026-03-09", "2026-03-16", "2026-03-23")

AUDIT = schema_of(
    log_partition=BIGINT,
    log_offset=BIGINT,
    message_id=STRING,
    sender_id=STRING,
    original_text=STRING,
    masked_text=STRING,
)

# The log schema plus each record's offset in the source log.
ORDERED_LOG = StructType([*LOG, StructField("source_offset", BIGINT)])


class ModerationOutput:
    """The `delivered` log and the `quarantine` and `audit` tables. `audit` holds unmasked text."""

    def __init__(self, spark: SparkSession, output: str):
        self.delivered = AppendTable(spark, f"{output}/delivered", LOG)
        self.quarantine = AppendTable(spark, f"{output}/quarantine", QUARANTINE)
        self.audit = AppendTable(spark, f"{output}/audit", AUDIT)
        self._verdicts_path = f"{output}/_verdicts"

    def append(self, batch_no: int, verdicts_df: DataFrame) -> None:
        """Idempotently append a moderated micro-batch to all three tables.

        The verdicts are staged first. A batch retried after a failure reuses the staged verdicts,
        so the tables stay consistent even if the rules changed between attempts.
        """
        staging = AppendTable(
            verdicts_df.sparkSession, self._verdicts_path, verdicts_df.schema
        )
        staged_by_this_run = staging.append(batch_no, verdicts_df)
        staged_df = staging.read([batch_no])
        run_concurrently(
            staged_df.sparkSession,
            partial(
                self.delivered.append, batch_no, verdicts.to_delivered_log(staged_df)
            ),
            partial(
                self.quarantine.append,
                batch_no,
                verdicts.get_quarantined_records(staged_df),
            ),
            partial(self.audit.append, batch_no, verdicts.build_audit_trail(staged_df)),
        )
        if staged_by_this_run:
            staging.folder(batch_no).remove()


def start_moderation(
    spark: SparkSession,
    message_log: str,
    block_log: str,
    word_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the message log, dropping blocked messages and masking banned words.

    Rules are refreshed before every micro-batch, so changes apply to later messages without a
    restart. Messages that were already delivered are never updated.
    """
    rules = LiveRules(spark, block_log, word_log)
    messages = decode_messages(stream_log(spark, message_log))
    moderate = partial(_moderate_batch, ModerationOutput(spark, output), rules)
    return StreamRunner(spark, output, progress, interval).on_each_batch(
        messages, moderate
    )


def _moderate_batch(
    tables: ModerationOutput, rules: LiveRules, batch_no: int, batch: DataFrame
) -> None:
    with rules.judge(batch, by=verdicts.Rules.moderate) as verdicts_df:
        tables.append(batch_no, verdicts_df)


def start_ordered_delivery(
    spark: SparkSession,
    message_log: str,
    block_log: str,
    word_log: str,
    destination: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Moderate like `start_moderation`, and deliver to a topic or a file-based log in input order.

    Records must arrive in offset order. All go to partition 0 of `destination`, so that a consumer
    reads every chat in order, even across restarts.
    """
    tables = ModerationOutput(spark, output)
    rules = LiveRules(spark, block_log, word_log)
    sink = Destination(spark, destination, output, ORDERED_LOG)

    def deliver_batch(batch_no: int, batch: DataFrame) -> None:
        _moderate_batch(tables, rules, batch_no, batch)
        log_cols = {
            "source_offset": F.col("log_offset"),
            "log_partition": F.lit(0).cast("bigint"),
        }
        records = tables.delivered.read([batch_no]).withColumns(log_cols)
        sink.append(batch_no, records, order="source_offset", partitions=[0])

    messages = decode_messages(stream_log(spark, message_log, split_backlog=False))
    return StreamRunner(spark, output, progress, interval).on_each_batch(
        messages, deliver_batch
    )


def start_forwarding(
    spark: SparkSession,
    log: str,
    topic: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Forward a log to a topic with at-least-once delivery, preserving partitions and order."""
    records = stream_log(spark, log, split_backlog=False)
    runner = StreamRunner(spark, topic, progress, interval)
    return runner.on_each_batch(
        records, lambda _, df: topics.send(topics.from_log(df), topic)
    )


def delivery_ordered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ordered delivery with a restart halfway, and return its single-partition output log."""
    dataset = Dataset(spark, data_dir)
    run = TrialRun.named(spark, "delivery")
    messages = Playback.in_halves(dataset.read("message_log"), F.col("log_offset"))
    destination = f"{run.output}-log"
    run.play(
        start_ordered_delivery,
        messages,
        *dataset.paths("block_log", "word_log"),
        destination,
    )
    delivered = read_table(spark, destination, ORDERED_LOG)
    return delivered.withColumnRenamed("log_offset", "out_offset").select(
        "out_offset", "source_offset", "record_key", "record_value", "record_ts"
    )


def moderate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming moderation with a restart halfway, and return the delivered JSON log."""
    dataset = Dataset(spark, data_dir)
    messages = Playback.in_halves(dataset.read("message_log"), F.col("log_offset"))
    output = TrialRun.named(spark, "moderation").play(
        start_moderation, messages, *dataset.paths("block_log", "word_log")
    )
    delivered = ModerationOutput(spark, output).delivered.read()
    return delivered.select("log_offset", "record_key", "record_value")


def moderate_stream_live_rules(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = WEEKLY_CUTS
) -> DataFrame:
    """Replay rules and messages in batches split at `cuts`, and return the delivered messages.

    In each input batch the rules arrive before the messages. The job keeps running through the rule
    changes, and is restarted once before the last batch.
    """
    dataset = Dataset(spark, data_dir)
    logs = [
        Playback.by_time(dataset.read(log), cuts) for log in ("message_log", *RULE_LOGS)
    ]
    output = TrialRun.named(spark, "live-rules").play_live(start_moderation, *logs)
    return decode_messages(ModerationOutput(spark, output).delivered.read()).select(
        "log_offset",
        (batch_index_by_time(cuts) + 1).alias("round_no"),
        "record_key",
        "message_id",
        "message_text",
    )
