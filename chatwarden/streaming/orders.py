"""Streaming order pipeline: a publisher and independently checkpointed readers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatwarden.functions.times import format_iso_timestamp
from chatwarden.operators.records import decode_orders, is_valid
from chatwarden.plans.batch_reader import BATCH_SIZE, BatchReader
from chatwarden.plans.orders import OrderPublisher
from chatwarden.sources.inputs import Dataset, stream_log, stream_table
from chatwarden.sources.outputs import AppendTable
from chatwarden.sources.schemas import (
    CONSUMED_ORDER_COLUMNS,
    ORDER_OUTBOX,
    STRING,
    schema_of,
)
from chatwarden.streaming.playback import Playback, TrialRun
from chatwarden.streaming.runner import StreamRunner

SINGLE_READER = "single_reader"
BATCH_READER = "batch_reader"
READERS = (SINGLE_READER, BATCH_READER)

ORDER_AUDIT = schema_of(**CONSUMED_ORDER_COLUMNS, audit_line=STRING)


def _format_audit_line() -> Column:
    line = F.format_string(
        "Order[id=%s, username=%s, createdAt=%s]",
        "order_id",
        "username",
        format_iso_timestamp("created_at"),
    )
    return F.when(is_valid(), line)


def audit_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the audit table, which has one row per order record, including invalid records."""
    return AppendTable(spark, output, ORDER_AUDIT)


def _start_single_reader(log: DataFrame, runner: StreamRunner) -> StreamingQuery:
    records = decode_orders(log).withColumn("audit_line", _format_audit_line())
    return runner.on_each_batch(
        records, audit_table(runner.spark, runner.output).append
    )


def _start_batch_reader(
    log: DataFrame, runner: StreamRunner, size: int = BATCH_SIZE
) -> StreamingQuery:
    reader = BatchReader(runner.spark, runner.output, size)
    return runner.on_each_batch(log, lambda _, records: reader.run(records))


def start_order_audit(
    spark: SparkSession,
    order_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one audit row per order record. An invalid record affects only its own row."""
    return _start_single_reader(
        stream_log(spark, order_log), StreamRunner(spark, output, progress, interval)
    )


def order_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log with a restart halfway, and return one audit row per record."""
    log = Playback.in_halves(
        Dataset(spark, data_dir).read("order_log"), F.col("log_offset")
    )
    output = TrialRun.named(spark, "order-audit").play(start_order_audit, log)
    audit_df = audit_table(spark, output).read()
    return audit_df.select("log_partition", "log_offset", "status", "audit_line")


def start_batch_reader(
    spark: SparkSession,
    order_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> StreamingQuery:
    """Consume an order log incrementally in batches of at most `batch_size` records.

    Each partition must arrive in offset order. Records are written to `<output>/records`, then one
    row per batch to `<output>/progress`. A batch is partial only if no more records are available.
    """
    log = stream_log(spark, order_log, split_backlog=False)
    return _start_batch_reader(
        log, StreamRunner(spark, output, progress, interval), batch_size
    )


def order_batch_reader_stream(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Replay the order log with one restart, and return each record with its batch metadata."""
    log = Playback.in_parts(
        Dataset(spark, data_dir).read("order_log"), F.col("log_offset"), 3
    )
    start_job = partial(start_batch_reader, batch_size=batch_size)
    reader = BatchReader(
        spark, TrialRun.named(spark, "batch-reader").play_live(start_job, log)
    )
    batches = reader.progress.read().withColumnRenamed("n_records", "batch_size")
    joined_df = reader.records.read().join(batches, ["log_partition", "batch_no"])
    return joined_df.select(
        *CONSUMED_ORDER_COLUMNS, "batch_no", "batch_size", "next_offset"
    )


def start_order_flow(
    spark: SparkSession,
    order_outbox: str,
    output: str,
    progress: str,
    interval: str | None = None,
    readers: Sequence[str] = READERS,
) -> list[StreamingQuery]:
    """Publish the outbox to `<output>/order_log`, and start each reader on that log.

    Each reader writes to `<output>/<reader>` and has its own checkpoint, so it can be omitted from
    a run, or stopped, and catch up later without affecting the others.
    """
    publisher = OrderPublisher(spark, output)
    orders = stream_table(spark, order_outbox, ORDER_OUTBOX)
    publisher_runner = StreamRunner(
        spark, publisher.log.path, f"{progress}/publisher", interval
    )
    queries = [publisher_runner.on_each_batch(orders, publisher.publish)]
    if interval is None:
        # An availableNow reader only sees data present at startup, so wait for the publisher.
        queries[0].awaitTermination()
    for name in readers:
        start_reader = {
            SINGLE_READER: _start_single_reader,
            BATCH_READER: _start_batch_reader,
        }[name]
        runner = StreamRunner(spark, f"{output}/{name}", f"{progress}/{name}", interval)
        queries.append(start_reader(publisher.log.stream(), runner))
    return queries


def read_stored_orders(spark: SparkSession, output: str, reader: str) -> DataFrame:
    """Return the valid orders that `reader` has written under `output`."""
    path = f"{output}/{reader}"
    table = (
        BatchReader(spark, path).records
        if reader == BATCH_READER
        else audit_table(spark, path)
    )
    orders = table.read().filter(is_valid())
    return orders.select(F.lit(reader).alias("reader_group"), *ORDER_OUTBOX.names)


def order_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end over the outbox, and return the orders stored by both readers.

    The batch reader is down while the second half is published, and then catches up.
    """
    orders = Dataset(spark, data_dir).read("order_outbox")
    run = TrialRun.named(spark, "order-flow")
    outbox = Playback(orders, F.pmod(F.hash("order_id"), 2), count=2)

    def run_flow(*readers: str) -> None:
        for query in start_order_flow(
            spark, outbox.path, run.output, run.progress, None, readers
        ):
            query.awaitTermination()

    outbox.deliver(0)
    run_flow(*READERS)
    outbox.deliver(1)
    run_flow(SINGLE_READER)
    run_flow(BATCH_READER)
    return reduce(
        DataFrame.union,
        (read_stored_orders(spark, run.output, name) for name in READERS),
    )
