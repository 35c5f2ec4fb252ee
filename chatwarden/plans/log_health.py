"""Data quality checks on the raw logs: profiling, offset gaps and record keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.times import utc_day
from chatwarden.operators.records import decode_messages, decode_orders
from chatwarden.operators.scans import OFFSET_SLICES, prefix_scan
from chatwarden.sources.inputs import Dataset, union_logs
from chatwarden.sources.schemas import LOGS


def _with_previous_record(records: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add `previous`, the offset and timestamp of the preceding record in the same partition."""
    scan_input = records.withColumn("previous", F.struct("log_offset", "record_ts"))
    return prefix_scan(
        scan_input, partition_cols, "log_offset", {"previous": F.max}, OFFSET_SLICES
    )


def log_scan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each log partition: offset and time ranges, keys, nulls and out-of-order timestamps."""
    partition_cols = ["log_name", "log_partition"]
    records = Dataset(spark, data_dir).read_logs(*LOGS)
    return (
        _with_previous_record(
            records.withColumn("no_value", F.isnull("record_value")), partition_cols
        )
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("n_records"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
            F.count_distinct("record_key").alias("n_keys"),
            F.count_if(F.isnull("record_key")).alias("n_null_keys"),
            F.count_if("no_value").alias("n_null_values"),
            F.count_if(F.col("record_ts") < F.col("previous.record_ts")).alias(
                "n_backward"
            ),
        )
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""
    prev_offset = F.col("previous.log_offset")
    offset = F.col("log_offset")
    return (
        _with_previous_record(log, ["log_partition"])
        .filter(offset - prev_offset > 1)
        .select(
            "log_partition",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("n_missing"),
            F.col("previous.record_ts").alias("ts_before"),
            F.col("record_ts").alias("ts_after"),
        )
    )


def order_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the order log to check for data loss."""
    return offset_gaps(Dataset(spark, data_dir).read("order_log"))


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose key is missing or differs from the sender or order id, per log and day.

    No job here relies on the key, but the broker partitions by it, so incorrectly keyed records
    lose the ordering guarantee for their sender or order.
    """
    dataset = Dataset(spark, data_dir)
    record_key = F.col("record_key")

    def select_keys(decoded: DataFrame, key_field: str) -> DataFrame:
        return decoded.select(
            "record_ts", record_key, F.col(key_field).alias("body_key")
        )

    logs = {
        "message_log": select_keys(
            decode_messages(dataset.read("message_log")), "sender_id"
        ),
        "order_log": select_keys(decode_orders(dataset.read("order_log")), "order_id"),
    }
    return (
        union_logs(logs)
        .filter(F.isnotnull("body_key"))
        .groupBy("log_name", utc_day("record_ts").alias("record_day"))
        .agg(
            F.count("*").alias("n_checked"),
            F.count_if(record_key.isNull()).alias("n_missing_key"),
            F.count_if(record_key != F.col("body_key")).alias("n_wrong_key"),
        )
    )
