"""Kafka topics as logs, addressed as `kafka://host:port[,host:port]/topic[?option=value]`.

Reading and writing require Spark's `spark-sql-kafka-0-10` package on the classpath.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMAT = "kafka"

_RECORDS_PER_CORE_AND_BATCH = 100_000

# Require acks from all in-sync replicas, and use an idempotent producer to deduplicate retries.
_WRITE_DEFAULTS = {
    "kafka.acks": "all",
    "kafka.retries": "10",
    "kafka.enable.idempotence": "true",
}


def is_topic(location: str) -> bool:
    """Return whether a location refers to a Kafka topic rather than Parquet files."""
    return location.startswith(f"{FORMAT}://")


def _options(location: str, topic_option: str) -> dict[str, str]:
    url = urlsplit(location)
    topic = url.path.strip("/")
    if not (is_topic(location) and url.netloc and topic):
        raise ValueError(f"a topic is written {FORMAT}://host:port/topic")
    extra_options = dict(parse_qsl(url.query))
    return {"kafka.bootstrap.servers": url.netloc, topic_option: topic, **extra_options}


def read_options(location: str, cores: int) -> dict[str, str]:
    """Build Kafka source options to read a topic from its earliest offsets across all cores."""
    defaults = {"startingOffsets": "earliest", "minPartitions": str(cores)}
    return {**defaults, **_options(location, "subscribe")}


def stream_options(location: str, cores: int) -> dict[str, str]:
    """Extend `read_options` with a limit on the number of records per micro-batch."""
    max_offsets = str(cores * _RECORDS_PER_CORE_AND_BATCH)
    return {"maxOffsetsPerTrigger": max_offsets, **read_options(location, cores)}


def write_options(location: str) -> dict[str, str]:
    """Build Kafka sink options for durable writes to a topic."""
    return {**_WRITE_DEFAULTS, **_options(location, "topic")}


def to_log(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the log schema."""
    return records.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.col("timestamp").alias("record_ts"),
    )


def from_log(log: DataFrame) -> DataFrame:
    """Convert a batch of log records to the Kafka sink schema, in offset order per partition.

    Ordering is only guaranteed per producer, so a partition's records in the batch go to one task.
    The `log_offset` header lets consumers deduplicate resent records.
    """
    offset = F.col("log_offset").cast("string").cast("binary")
    header = F.struct(F.lit("log_offset").alias("key"), offset.alias("value"))
    return (
        log.repartition("log_partition")
        .sortWithinPartitions("log_offset")
        .select(
            F.col("record_key").alias("key"),
            F.col("record_value").alias("value"),
            F.col("log_partition").cast("int").alias("partition"),
            F.array(header).alias("headers"),
        )
    )


def send(rows: DataFrame, location: str) -> None:
    """Write the output of `from_log` to a topic, blocking until all records are acknowledged."""
    rows.write.save(format=FORMAT, mode="append", **write_options(location))
