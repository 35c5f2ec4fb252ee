"""Maintain the blocklist and banned word tables from their changelog streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatwarden.operators.changelog import rule_table, is_rule_enabled
from chatwarden.plans.loads import SECOND_LOAD_FROM
from chatwarden.sources.inputs import Dataset, stream_log, union_logs
from chatwarden.sources.outputs import MergedTable
from chatwarden.sources.schemas import RULE_LOGS
from chatwarden.streaming.playback import Playback, TrialRun
from chatwarden.streaming.runner import StreamRunner


def _get_rule_tables(spark: SparkSession, output: str) -> dict[str, MergedTable]:
    return {
        log_name: rule_table(spark, f"{output}/{log_name}") for log_name in RULE_LOGS
    }


def start_rule_stores(
    spark: SparkSession,
    block_log: str,
    word_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply streaming changelog upserts and deletes to the two rule tables under `output`."""
    tables = _get_rule_tables(spark, output)

    def upsert(batch_no: int, records: DataFrame) -> None:
        for log_name, table in tables.items():
            table.merge(batch_no, records.filter(F.col("log_name") == log_name))

    streams = {
        "block_log": stream_log(spark, block_log),
        "word_log": stream_log(spark, word_log),
    }
    return StreamRunner(spark, output, progress, interval).on_each_batch(
        union_logs(streams), upsert
    )


def read_rule_stores(spark: SparkSession, output: str) -> DataFrame:
    """Return the current rules from both tables, excluding tombstones."""
    rules_df = union_logs(
        {name: table.read() for name, table in _get_rule_tables(spark, output).items()}
    )
    return rules_df.filter(F.isnotnull("record_value")).select(
        "log_name",
        F.col("record_key").alias("rule_key"),
        F.col("record_value").alias("rule_value"),
        "log_offset",
        is_rule_enabled().alias("is_active"),
    )


def rule_stores_stream(
    spark: SparkSession, data_dir: str, cut: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Replay both rule logs with a restart at timestamp `cut`, and return the resulting rules."""
    logs = [
        Playback.by_time(Dataset(spark, data_dir).read(name), [cut])
        for name in RULE_LOGS
    ]
    return read_rule_stores(
        spark, TrialRun.named(spark, "rules").play(start_rule_stores, *logs)
    )
