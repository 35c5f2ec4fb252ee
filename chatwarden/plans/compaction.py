"""Compact rule logs to a retention window while preserving older rules that are still active."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.times import HOUR, timestamp_literal
from chatwarden.operators.changelog import filter_keyed_records
from chatwarden.sources.inputs import Dataset, read_log, union_logs
from chatwarden.sources.outputs import replace_tables
from chatwarden.sources.schemas import LOG, RULE_LOGS
from chatwarden.sources.scratch import new_scratch_path


def compact_changelog(log: DataFrame, horizon: Column) -> DataFrame:
    """Compact `log`, preserving its active keys at every point in time from `horizon` onwards.

    All records with a timestamp after the horizon are retained. Of the rest, only the last record
    per key is retained, unless it is a tombstone with no earlier retained record to supersede.
    Records without a key are dropped.
    """
    is_recent = F.col("record_ts") > horizon
    offset = F.col("log_offset")
    supersedes_recent = F.col("first_recent") < F.col("last_old.log_offset")
    compacted = (
        filter_keyed_records(log)
        .groupBy("record_key")
        .agg(
            F.max_by(F.struct(*LOG.names), F.when(~is_recent, offset)).alias(
                "last_old"
            ),
            F.min(F.when(is_recent, offset)).alias("first_recent"),
        )
        .filter(F.isnotnull("last_old.record_value") | supersedes_recent)
    )
    return (
        filter_keyed_records(log)
        .filter(is_recent)
        .unionByName(compacted.select("last_old.*"))
    )


def compact_rule_logs(
    spark: SparkSession,
    block_log: str,
    word_log: str,
    output: str,
    retention_hours: int = 168,
    horizon: str | None = None,
) -> DataFrame:
    """Write compacted copies of both rule logs to `<output>/block_log` and `<output>/word_log`.

    `horizon` is an ISO-8601 cutoff and defaults to `retention_hours` before each log's latest
    timestamp. Moderation jobs can read the compacted logs in place of the originals.
    """

    def read_and_compact(path: str) -> DataFrame:
        log = read_log(spark, path)
        if horizon:
            return compact_changelog(log, timestamp_literal(horizon))
        (max_micros,) = log.agg(F.zeroifnull(F.max(F.unix_micros("record_ts")))).first()
        return compact_changelog(
            log, F.timestamp_micros(F.lit(max_micros - retention_hours * HOUR))
        )

    replace_tables(
        output,
        block_log=read_and_compact(block_log),
        word_log=read_and_compact(word_log),
    )
    return union_logs({name: read_log(spark, f"{output}/{name}") for name in RULE_LOGS})


def rule_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of both rule logs after compaction with seven-day retention."""
    log_paths = Dataset(spark, data_dir).paths(*RULE_LOGS)
    return compact_rule_logs(spark, *log_paths, new_scratch_path(spark, "compacted"))
