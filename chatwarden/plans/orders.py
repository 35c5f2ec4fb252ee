"""The order feed: publishing orders to a log and ingesting the log into tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chatwarden.functions.keys import is_valid_order_id
from chatwarden.operators.publishing import LogWriter
from chatwarden.operators.records import ORDER_LAYOUT, decode_orders, encode, is_valid
from chatwarden.plans.loads import SECOND_LOAD_FROM, split_loads
from chatwarden.sources.inputs import Dataset, read_log, read_table
from chatwarden.sources.outputs import (
    AppendTable,
    MergedTable,
    replace_tables,
    run_concurrently,
)
from chatwarden.sources.schemas import (
    BIGINT,
    LOG,
    ORDER_OUTBOX,
    QUARANTINE,
    STRING,
    TIMESTAMP,
    schema_of,
)
from chatwarden.sources.scratch import new_scratch_path, temporary_table

ORDER_LOG_PARTITIONS = 3

ORDER_TABLE = schema_of(
    order_id=STRING,
    username=STRING,
    created_at=TIMESTAMP,
    n_records=BIGINT,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    last_partition=BIGINT,
    last_offset=BIGINT,
)


def to_order_records(orders: DataFrame, partitions: Sequence[int]) -> DataFrame:
    """Encode orders with a valid id as JSON records, keyed and hash-partitioned by that id.

    The records have a nondeterministic `position` and no offsets yet. Materialize them before
    reading them more than once.
    """
    valid_orders = orders.filter(is_valid_order_id("order_id"))
    partition_index = F.pmod(F.xxhash64("order_id"), len(partitions)).cast("int")
    return valid_orders.withColumn("order_id", F.lower("order_id")).select(
        F.monotonically_increasing_id().alias("position"),
        F.lit(list(partitions))[partition_index].cast("bigint").alias("log_partition"),
        F.col("order_id").alias("record_key"),
        encode(ORDER_LAYOUT).alias("record_value"),
        F.current_timestamp().alias("record_ts"),
    )


class OrderPublisher:
    """Writes valid orders to the log `<output>/order_log` and the rest to `<output>/rejected`."""

    def __init__(
        self, spark: SparkSession, output: str, partitions: int = ORDER_LOG_PARTITIONS
    ):
        # Partition directories by a copy of `log_partition`, so any reader finds it in the files.
        partitioned_schema = StructType([*LOG, StructField("part", BIGINT)])
        self.log = AppendTable(
            spark, f"{output}/order_log", partitioned_schema, ["part"]
        )
        self.rejected = AppendTable(spark, f"{output}/rejected", ORDER_OUTBOX)
        self._writer = LogWriter(self.log, self.log.read)
        self._partitions = range(partitions)

    def publish(self, load: int, orders: DataFrame) -> None:
        """Append a numbered load of orders as JSON keyed by id; a repeated load is skipped.

        Offsets stay contiguous within each partition as long as the load numbers increase.
        """

        def append_records() -> None:
            with temporary_table(
                to_order_records(orders, self._partitions), "orders"
            ) as records:
                partitioned_records = records.withColumn("part", F.col("log_partition"))
                self._writer.append(
                    load, partitioned_records, "position", self._partitions
                )

        rejects = orders.filter(~is_valid_order_id("order_id"))
        append_rejects = partial(self.rejected.append, load, rejects)
        run_concurrently(orders.sparkSession, append_records, append_rejects)


def publish_orders(
    spark: SparkSession, order_outbox: str, output: str, load: int
) -> DataFrame:
    """Publish one numbered load of orders to the three-partition log `<output>/order_log`."""
    publisher = OrderPublisher(spark, output)
    publisher.publish(load, read_table(spark, order_outbox, ORDER_OUTBOX))
    return publisher.log.read().select(*LOG.names)


def order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox orders as a partitioned log of JSON records keyed by order id."""
    order_outbox = Dataset(spark, data_dir).path("order_outbox")
    log = publish_orders(
        spark, order_outbox, new_scratch_path(spark, "order-log"), load=0
    )
    return log.select("record_key", "record_value", "log_partition")


def ingest_orders(spark: SparkSession, order_log: str, output: str) -> DataFrame:
    """Decode an order log into the `orders` and `quarantine` tables under `output`."""
    records = decode_orders(read_log(spark, order_log)).withColumn(
        "record_value", F.when(~is_valid(), F.col("record_value"))
    )
    with temporary_table(records, "decoded") as decoded:
        rejects = decoded.filter(~is_valid()).select(
            *LOG.names, F.col("status").alias("reason")
        )
        orders = decoded.filter(is_valid()).select(
            "log_partition",
            "log_offset",
            "record_key",
            "order_id",
            "username",
            "created_at",
        )
        return replace_tables(output, orders=orders, quarantine=rejects)


def order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of the order log as a typed table."""
    order_log = Dataset(spark, data_dir).path("order_log")
    return ingest_orders(spark, order_log, new_scratch_path(spark, "orders"))


class OrderTable:
    """Keeps one row per order id with its latest content, deduplicating resent orders."""

    def __init__(self, spark: SparkSession, output: str):
        self._orders = MergedTable(
            spark, f"{output}/orders", ORDER_TABLE, _merge_order_records
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", QUARANTINE)

    def merge(self, load: int, log: DataFrame) -> None:
        """Upsert a numbered load of log records; a repeated load is skipped."""
        reason = F.when(~is_valid(), F.col("status")).when(
            F.isnull("order_id"), "no_id"
        )
        records = decode_orders(log).withColumns(
            {
                "reason": reason,
                "record_value": F.when(reason.isNotNull(), F.col("record_value")),
            }
        )
        with temporary_table(records, "decoded") as decoded:
            self.quarantine.append(load, decoded.filter(F.isnotnull("reason")))
            upserts = decoded.filter(F.isnull("reason")).withColumns(
                {
                    "n_records": F.lit(1).cast("bigint"),
                    "first_ts": F.col("record_ts"),
                    "last_ts": F.col("record_ts"),
                    "last_partition": F.col("log_partition"),
                    "last_offset": F.col("log_offset"),
                }
            )
            self._orders.merge(load, upserts)

    def read(self) -> DataFrame:
        """Return the orders as of the latest merged load."""
        return self._orders.read().drop("last_partition", "last_offset")


def _merge_order_records(sends: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("last_ts", "last_partition", "last_offset", "username", "created_at")
    )
    return (
        sends.groupBy("order_id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_ts").alias("first_ts"),
            latest.alias("latest"),
        )
        .select("*", "latest.*")
        .select(*ORDER_TABLE.names)
    )


def upsert_orders(spark: SparkSession, order_log: str, output: str, load: int) -> None:
    """Merge one numbered load of order records into the order table under `output`."""
    OrderTable(spark, output).merge(load, read_log(spark, order_log))


def order_table_upsert(
    spark: SparkSession, data_dir: str, cut: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert the order log in two loads split at `cut` and return one row per order."""
    table = OrderTable(spark, new_scratch_path(spark, "order-table"))
    for load, records in enumerate(
        split_loads(Dataset(spark, data_dir).read("order_log"), cut)
    ):
        table.merge(load, records)
    return table.read()


def order_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the outbox with the log to find unsent, log-only and conflicting orders."""
    data = Dataset(spark, data_dir)
    outbox_orders = (
        data.read("order_outbox")
        .filter(is_valid_order_id("order_id"))
        .select(
            F.lower("order_id").alias("order_id"),
            "username",
            F.lit(False).alias("in_log"),
        )
    )
    log_orders = (
        decode_orders(data.read("order_log"))
        .filter(F.isnotnull("order_id"))
        .select("order_id", "username", F.lit(True).alias("in_log"))
    )
    # Wrap the username in a struct so that min and max treat null as a distinct value.
    username_struct = F.struct("username")
    status = (
        F.when(F.col("n_log") == 0, "unsent")
        .when(F.col("n_outbox") == 0, "log_only")
        .when(F.col("names_differ"), "conflict")
        .otherwise("matched")
    )
    return (
        outbox_orders.unionByName(log_orders)
        .groupBy("order_id")
        .agg(
            F.count_if(~F.col("in_log")).alias("n_outbox"),
            F.count_if("in_log").alias("n_log"),
            (F.min(username_struct) != F.max(username_struct)).alias("names_differ"),
        )
        .select("order_id", "n_outbox", "n_log", status.alias("status"))
    )
