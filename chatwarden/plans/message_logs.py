"""Convert messages between raw JSON logs and typed tables, and validate log contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.keys import fingerprint
from chatwarden.operators.blocking import flag_blocked
from chatwarden.operators.records import (
    MALFORMED,
    MESSAGE_LAYOUT,
    decode_messages,
    encode,
    is_valid,
)
from chatwarden.operators.verdicts import find_unusable_records
from chatwarden.sources.inputs import Dataset, read_log, read_table
from chatwarden.sources.outputs import replace_tables
from chatwarden.sources.schemas import CHAT_MESSAGES, LOG
from chatwarden.sources.scratch import new_scratch_path, temporary_table


def ingest_messages(spark: SparkSession, message_log: str, output: str) -> DataFrame:
    """Decode a raw message log into the `messages` and `quarantine` tables under `output`."""
    records = decode_messages(read_log(spark, message_log)).withColumn(
        "record_value", F.when(~is_valid(), F.col("record_value"))
    )
    with temporary_table(records, "decoded") as decoded:
        messages = decoded.filter(is_valid()).drop(
            "log_partition", "record_value", "status"
        )
        return replace_tables(
            output, messages=messages, quarantine=_get_malformed_records(decoded)
        )


def filter_blocked(
    spark: SparkSession, message_log: str, block_log: str, output: str
) -> DataFrame:
    """Copy valid, unblocked records unchanged to the log at `<output>/passed`.

    Malformed records are written to `<output>/quarantine`.
    """
    decoded = decode_messages(read_log(spark, message_log))
    records = flag_blocked(decoded, read_log(spark, block_log))
    with temporary_table(
        records.select(*LOG.names, "status", "is_blocked"), "flagged"
    ) as flagged:
        allowed = flagged.filter(is_valid() & ~F.col("is_blocked")).select(*LOG.names)
        return replace_tables(
            output, passed=allowed, quarantine=_get_malformed_records(flagged)
        )


def collect_rejects(
    spark: SparkSession, message_log: str, block_log: str, output: str
) -> DataFrame:
    """Write the records that would stop fail-fast moderation to `<output>/quarantine`."""
    decoded = decode_messages(read_log(spark, message_log))
    rejects = find_unusable_records(decoded, read_log(spark, block_log))
    return replace_tables(output, quarantine=rejects)


def publish_messages(spark: SparkSession, chat_messages: str, output: str) -> DataFrame:
    """Write stored messages to `<output>/message_log` as a JSON log keyed by sender.

    `message_no` is used as the offset, so the moderation jobs can read the log directly.
    """
    log = read_table(spark, chat_messages, CHAT_MESSAGES).select(
        F.col("message_no").alias("log_offset"),
        F.lit(0).cast("bigint").alias("log_partition"),
        F.col("sender_id").alias("record_key"),
        encode(MESSAGE_LAYOUT, iso_time=True).alias("record_value"),
        "record_ts",
    )
    return replace_tables(output, message_log=log)


def _get_malformed_records(decoded: DataFrame) -> DataFrame:
    malformed = decoded.filter(F.col("status") == MALFORMED)
    return malformed.select(*LOG.names, F.col("status").alias("reason"))


def message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of the raw message log as a typed table."""
    log_path = Dataset(spark, data_dir).path("message_log")
    return ingest_messages(spark, log_path, new_scratch_path(spark, "ingest"))


def block_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that pass the blocklist, with their bytes unchanged."""
    dataset = Dataset(spark, data_dir)
    output = new_scratch_path(spark, "block-filter")
    allowed = filter_blocked(
        spark, dataset.path("message_log"), dataset.path("block_log"), output
    )
    return allowed.select("log_offset", "record_key", "record_value")


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records moderation cannot process, with the reason, for repair and resending."""
    dataset = Dataset(spark, data_dir)
    output = new_scratch_path(spark, "rejects")
    rejects = collect_rejects(
        spark, dataset.path("message_log"), dataset.path("block_log"), output
    )
    return rejects.select(
        "log_offset", "reason", "record_key", "record_value", "record_ts"
    )


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored messages as keyed JSON records, the input format for moderation."""
    messages_path = Dataset(spark, data_dir).path("chat_messages")
    log = publish_messages(spark, messages_path, new_scratch_path(spark, "publish"))
    return log.select(
        F.col("log_offset").alias("message_no"), "record_key", "record_value"
    )


def message_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate message ids in the log; `n_versions` above 1 indicates conflicting content."""
    decoded = decode_messages(Dataset(spark, data_dir).read("message_log"))
    content_hash = fingerprint(
        F.to_json(F.array("sender_id", "recipient_id", "message_text"))
    )
    return (
        decoded.filter(F.isnotnull("message_id"))
        .groupBy("message_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct(content_hash).alias("n_versions"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
        .filter(F.col("n_records") > 1)
    )
