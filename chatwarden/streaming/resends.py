"""Deduplicate resent messages in the raw stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatwarden.operators.records import decode_messages, is_valid
from chatwarden.sources.inputs import Dataset, stream_log
from chatwarden.sources.outputs import AppendTable
from chatwarden.sources.schemas import LOG
from chatwarden.streaming.playback import Playback, TrialRun
from chatwarden.streaming.runner import StreamRunner

_POSITION_COLUMNS = ["log_offset", "log_partition"]


def start_resend_filter(
    spark: SparkSession,
    message_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate by sender and message id into the log at `output`, with no lateness limit.

    The first record to arrive in any partition is kept; within a micro-batch, the one with the
    lowest offset. `dropDuplicates` would keep an arbitrary one, so the state tracks each message's
    first occurrence instead. A record is written only if its micro-batch also contains a state
    update with the same offset and partition.
    """
    output_table = AppendTable(spark, output, LOG)
    log = stream_log(spark, message_log, split_backlog=False)
    position = F.struct(*_POSITION_COLUMNS)
    # A record without an id cannot be a resend, so use its log position to make its key unique.
    dedup_keys = ["sender_id", "message_id", F.when(F.isnull("message_id"), position)]
    first_positions = (
        decode_messages(log)
        .filter(is_valid())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*dedup_keys)
        .agg(F.min(F.struct("batch_time", position.alias("position"))).alias("arrival"))
        .select("arrival.position.*")
    )
    records = log.select(*_POSITION_COLUMNS, F.struct(*LOG.names).alias("record"))

    def write_deduplicated(batch_no: int, batch: DataFrame) -> bool:
        by_position = batch.groupBy(*_POSITION_COLUMNS).agg(
            F.count("*").alias("n_rows"),
            F.any_value("record", ignoreNulls=True).alias("record"),
        )
        return output_table.append(
            batch_no, by_position.filter(F.col("n_rows") == 2).select("record.*")
        )

    combined_df = records.unionByName(first_positions, allowMissingColumns=True)
    return StreamRunner(spark, output, progress, interval).on_each_update(
        combined_df, write_deduplicated
    )


def resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw message log with a restart halfway, and return the deduplicated records."""
    log = Playback.in_halves(
        Dataset(spark, data_dir).read("message_log"), F.col("log_offset")
    )
    output = TrialRun.named(spark, "resends").play(start_resend_filter, log)
    return (
        AppendTable(spark, output, LOG)
        .read()
        .select("log_offset", "record_key", "record_value")
    )
