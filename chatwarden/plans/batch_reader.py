"""Consume the order log in small batches, recording progress for each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.operators.frames import lookup_join
from chatwarden.operators.offsets import (
    is_pending,
    prune_after_end_offsets,
    prune_consumed_offsets,
)
from chatwarden.operators.records import decode_orders, is_valid
from chatwarden.operators.scans import (
    OFFSET_SLICES,
    UNSLICED,
    add_row_number,
    prefix_scan,
)
from chatwarden.sources.inputs import Dataset, read_log
from chatwarden.sources.outputs import AppendTable, run_concurrently
from chatwarden.sources.schemas import BIGINT, CONSUMED_ORDER_COLUMNS, schema_of
from chatwarden.sources.scratch import new_scratch_path

BATCH_SIZE = 10

BATCHED_RECORDS = schema_of(batch_no=BIGINT, **CONSUMED_ORDER_COLUMNS)
BATCH_PROGRESS = schema_of(
    log_partition=BIGINT,
    batch_no=BIGINT,
    first_offset=BIGINT,
    last_offset=BIGINT,
    n_records=BIGINT,
    n_valid=BIGINT,
    n_unreadable=BIGINT,
    next_offset=BIGINT,
)
POSITIONS = schema_of(log_partition=BIGINT, next_offset=BIGINT, n_batches=BIGINT)


class BatchReader:
    """Reads each partition of an order log in consecutive fixed-size batches.

    `records` holds the consumed records, partitioned by `status`. `progress` has one row per
    batch, including the offset to resume from. Each run also checkpoints one position per
    partition, which is the only state the next run needs.
    """

    def __init__(self, spark: SparkSession, output: str, batch_size: int = BATCH_SIZE):
        if batch_size < 1:
            raise ValueError("a batch must hold at least one record")
        self.records = AppendTable(
            spark, f"{output}/records", BATCHED_RECORDS, ["status"]
        )
        self.progress = AppendTable(spark, f"{output}/progress", BATCH_PROGRESS)
        self._positions = AppendTable(spark, f"{output}/positions", POSITIONS)
        self._batch_size = batch_size

    def run(self, log: DataFrame, max_batches: int | None = None) -> None:
        """Resume from the checkpoint and read to the end, or up to `max_batches` per partition."""
        load_id = min(self.progress.next_load(), self._positions.next_load())
        if self.records.folder(load_id).exists():
            # The previous run stopped after writing its records but before saving its progress.
            self._save_progress(load_id)
            load_id += 1
        pending = log.withColumn("n_batches", F.lit(0))
        if load_id > 0:
            positions = self._positions.read([load_id - 1])
            pending = lookup_join(
                prune_consumed_offsets(log, positions), positions, ["log_partition"]
            )
            pending = pending.filter(is_pending())
        limit = None if max_batches is None else max_batches * self._batch_size
        batch_no = F.zeroifnull("n_batches") + F.expr(
            f"(record_no - 1) DIV {self._batch_size}"
        )
        batched = _limit_per_partition(pending, limit).withColumn("batch_no", batch_no)
        self.records.append(load_id, decode_orders(batched))
        self._save_progress(load_id)

    def _save_progress(self, load_id: int) -> None:
        records = self.records.read([load_id])
        next_offset = F.col("log_offset") + 1
        batch_stats = records.groupBy("log_partition", "batch_no").agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.count("*").alias("n_records"),
            F.count_if(is_valid()).alias("n_valid"),
            F.count_if(~is_valid()).alias("n_unreadable"),
            F.max(next_offset).alias("next_offset"),
        )
        new_positions = records.select(
            "log_partition", next_offset, F.col("batch_no") + 1
        )
        positions = (
            self._positions.read([load_id - 1] if load_id else [])
            .union(new_positions)
            .groupBy("log_partition")
            .agg(*(F.max(name).alias(name) for name in ("next_offset", "n_batches")))
        )
        run_concurrently(
            records.sparkSession,
            partial(self.progress.append, load_id, batch_stats),
            partial(self._positions.append, load_id, positions),
        )


def _limit_per_partition(pending: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` records per partition (all if None), with a 1-based `record_no`."""
    if limit is None:
        return add_row_number(pending, ["log_partition"], "log_offset", "record_no")
    # Use per-slice counts to find the end offsets, so later records are never shuffled.
    slice_no = F.shiftright("log_offset", OFFSET_SLICES[0]).alias("slice_no")
    slice_stats = pending.groupBy("log_partition", slice_no).agg(
        F.count("*").alias("n_before"), F.max("log_offset").alias("last_offset")
    )
    end_offsets = (
        prefix_scan(
            slice_stats, ["log_partition"], "slice_no", {"n_before": F.sum}, UNSLICED
        )
        .filter(F.zeroifnull("n_before") < limit)
        .groupBy("log_partition")
        .agg(F.max("last_offset").alias("last_offset"))
    )
    return _limit_per_partition(
        prune_after_end_offsets(pending, end_offsets), None
    ).filter(F.col("record_no") <= limit)


def read_order_batches(
    spark: SparkSession,
    order_log: str,
    output: str,
    max_batches: int | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Consume an order log in batches, resuming from the checkpoint under `output`."""
    reader = BatchReader(spark, output, batch_size)
    reader.run(read_log(spark, order_log), max_batches)
    return reader.progress.read()


def order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, invalid record count and offsets of each ten-record batch.

    The reader is restarted after the first batch of each partition.
    """
    order_log = Dataset(spark, data_dir).path("order_log")
    output = new_scratch_path(spark, "batches")
    read_order_batches(spark, order_log, output, max_batches=1)
    return read_order_batches(spark, order_log, output)
