"""Repair of malformed messages that have an unambiguous fix, so that they can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.operators.records import MALFORMED, decode_messages, is_valid
from chatwarden.sources.inputs import Dataset, read_log
from chatwarden.sources.outputs import replace_tables
from chatwarden.sources.schemas import LOG
from chatwarden.sources.scratch import new_scratch_path, temporary_table

# Known client formatting errors, each mapped to (pattern, replacement) and applied in this order.
REPAIRS = {
    "wrapped_in_array": (r"(?s)^\s*\[\s*(\{.*\})\s*\]\s*\z", "$1"),
    "trailing_comma": (r",\s*+\}\s*+\z", "}"),
    "epoch_milliseconds": (r'([{,]\s*"timestamp"\s*:\s*\d{10})(\d{3}\s*[,}])', "$1.$2"),
    "missing_utc_zone": (r'([{,]\s*"timestamp"\s*:\s*"[\d-]+T[\d:.]+)"', '$1Z"'),
}


def _apply_repairs(records: DataFrame) -> DataFrame:
    """Rewrite `record_value` and list the applied fixes in `repairs`."""
    records = records.withColumn("repairs", F.array().cast("array<string>"))
    for name, (pattern, replacement) in REPAIRS.items():
        applied_repair = F.when(F.col("record_value").rlike(pattern), name)
        records = records.withColumns(
            {
                "repairs": F.array_append("repairs", applied_repair),
                "record_value": F.regexp_replace("record_value", pattern, replacement),
            }
        )
    return records.withColumn("repairs", F.array_join("repairs", ","))


def repair_messages(spark: SparkSession, message_log: str, output: str) -> DataFrame:
    """Repair malformed records from a log or quarantine table into the log `<output>/repaired`.

    A record counts as repaired only if it then passes the standard strict decoding. The rest are
    written unchanged to `<output>/beyond_repair`.
    """
    decoded = decode_messages(read_log(spark, message_log))
    malformed = decoded.filter(F.col("status") == MALFORMED).select(
        *LOG.names, F.col("record_value").alias("original_value")
    )
    with temporary_table(
        decode_messages(_apply_repairs(malformed)), "retried"
    ) as retried:
        rejects = retried.filter(~is_valid()).withColumn(
            "record_value", F.col("original_value")
        )
        return replace_tables(
            output,
            repaired=retried.filter(is_valid()).select(*LOG.names, "repairs"),
            beyond_repair=rejects.select(*LOG.names),
        )


def message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repairable malformed messages with their applied fixes and new values."""
    message_log = Dataset(spark, data_dir).path("message_log")
    repaired = repair_messages(spark, message_log, new_scratch_path(spark, "repair"))
    return repaired.select("log_offset", "repairs", "record_key", "record_value")
