"""Reader group offset commits: resuming from them, and reports on lag and rewinds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.times import micros_between
from chatwarden.operators.frames import lookup_join
from chatwarden.operators.offsets import is_pending, prune_consumed_offsets
from chatwarden.operators.records import decode_orders
from chatwarden.operators.scans import OFFSET_SLICES, prefix_scan
from chatwarden.sources.inputs import Dataset, read_log, read_table
from chatwarden.sources.outputs import AppendTable
from chatwarden.sources.schemas import (
    CONSUMED_ORDER_COLUMNS,
    ORDER_COMMITS,
    STRING,
    schema_of,
)
from chatwarden.sources.scratch import (
    frees_working_tables,
    materialize,
    new_scratch_path,
)

RESUMED_RECORDS = schema_of(reader_group=STRING, **CONSUMED_ORDER_COLUMNS)

_READER_KEYS = ["reader_group", "log_partition"]


class ReaderGroups:
    """Per-partition committed offsets of every reader group with at least one commit.

    The highest-numbered commit takes precedence, even if an earlier one has a higher offset.
    """

    def __init__(self, commits: DataFrame):
        last_offset = F.max_by("next_offset", "commit_no").alias("next_offset")
        self._positions = materialize(
            commits.groupBy(*_READER_KEYS).agg(last_offset), "positions"
        )
        self._groups = self._positions.select("reader_group").distinct()

    def readers(self, log: DataFrame) -> DataFrame:
        """Return `next_offset` for every group and log partition, or null if none is committed."""
        partitions = log.agg(F.collect_set("log_partition")).scalar()
        group_partitions = self._groups.withColumn("log_partition", partitions)
        group_partitions = group_partitions.withColumn(
            "log_partition", F.explode("log_partition")
        )
        return materialize(
            group_partitions.join(self._positions, _READER_KEYS, "left"), "readers"
        )

    def for_each(self, log: DataFrame) -> DataFrame:
        """Replicate each record once per `reader_group`."""
        return lookup_join(
            log, self.readers(log).select(*_READER_KEYS), ["log_partition"], "inner"
        )

    def pending(self, log: DataFrame) -> DataFrame:
        """Return each group's unconsumed order records, decoding each record only once."""
        readers = self.readers(log)
        min_offset = F.when(
            F.bool_and(F.isnotnull("next_offset")), F.min("next_offset")
        )
        cutoffs = (
            readers.groupBy("log_partition")
            .agg(min_offset.alias("next_offset"))
            .dropna()
        )
        records = decode_orders(prune_consumed_offsets(log, cutoffs))
        return lookup_join(records, readers, ["log_partition"], "inner").filter(
            is_pending()
        )


def resume_readers(
    spark: SparkSession, order_log: str, order_commits: str, output: str
) -> DataFrame:
    """Consume each reader group's pending records, then commit the new offsets.

    Appends to `<output>/records` and `<output>/commits`, and returns the records of this run. Later
    runs resume from the new commits, so they read only records that have arrived since.
    """
    records_table = AppendTable(spark, f"{output}/records", RESUMED_RECORDS)
    commits_table = AppendTable(spark, f"{output}/commits", ORDER_COMMITS)
    commits = read_table(spark, order_commits, ORDER_COMMITS).unionByName(
        commits_table.read()
    )
    load = commits_table.next_load()
    records_table.append(
        load, ReaderGroups(commits).pending(read_log(spark, order_log))
    )
    records = records_table.read([load])
    last_commit_no = commits.agg(F.max("commit_no")).scalar()
    new_commits = (
        records.groupBy(*_READER_KEYS)
        .agg((F.max("log_offset") + 1).alias("next_offset"))
        .withColumn("commit_no", last_commit_no + 1 + F.monotonically_increasing_id())
        .withColumn("committed_at", F.current_timestamp())
    )
    commits_table.append(load, new_commits)
    return records


def order_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records each reader group consumes when resuming from its committed offsets."""
    data = Dataset(spark, data_dir)
    output = new_scratch_path(spark, "order-resume")
    return resume_readers(
        spark, data.path("order_log"), data.path("order_commits"), output
    )


@frees_working_tables
def order_reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader group's lag in each partition of the order log.

    The log is aggregated once for all groups: per offset slice, and per record only in slices that
    contain a committed offset. A prefix scan in descending offset order then gives every group its
    totals for each partition.
    """
    data = Dataset(spark, data_dir)
    log = data.read("order_log")
    readers = ReaderGroups(data.read("order_commits")).readers(log)

    def slice_start(offset: str) -> Column:
        return F.shiftleft(
            F.shiftright(offset, OFFSET_SLICES[0]), OFFSET_SLICES[0]
        ).alias("slice")

    reader_slices = readers.select(
        "log_partition", slice_start("next_offset"), F.lit(1).alias("taken")
    )
    sliced_log = log.select("*", slice_start("log_offset"))
    range_start = F.when(F.isnull("taken"), F.col("slice")).otherwise(
        F.col("log_offset")
    )
    range_stats = materialize(
        lookup_join(sliced_log, reader_slices.distinct(), ["log_partition", "slice"])
        .groupBy("log_partition", (-range_start).alias("from_end"))
        .agg(F.count("*"), F.min("record_ts"), F.max("log_offset") + 1)
        .toDF(
            "log_partition", "from_end", "n_pending", "oldest_pending_ts", "end_offset"
        ),
        "stretches",
    )
    end_offsets = range_stats.groupBy("log_partition").agg(
        F.max("end_offset").alias("end_offset")
    )
    positions = readers.withColumn(
        "from_end", F.coalesce(-F.col("next_offset"), F.lit(2**63 - 1))
    )
    timeline = range_stats.drop("end_offset").unionByName(
        positions, allowMissingColumns=True
    )
    lag_aggs = {"n_pending": F.sum, "oldest_pending_ts": F.min}
    # Offset ranges have a null group, so they sort before reader rows at the same offset.
    lag = prefix_scan(
        timeline,
        ["log_partition"],
        "from_end",
        lag_aggs,
        OFFSET_SLICES,
        ["reader_group"],
    )
    return (
        lookup_join(
            lag.filter(F.isnotnull("reader_group")), end_offsets, ["log_partition"]
        )
        .select(*_READER_KEYS, "next_offset", "end_offset", *lag_aggs)
        .fillna(0, ["n_pending"])
    )


@frees_working_tables
def order_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commit latency of every order record for each reader group.

    Commits can rewind, so the first commit past a record is not necessarily the next by offset. It
    is the running minimum by commit number, scanning each partition in descending offset order.
    """
    data = Dataset(spark, data_dir)
    commits = data.read("order_commits")
    first_commits = commits.groupBy(
        *_READER_KEYS, (F.col("next_offset") - 1).alias("log_offset")
    ).agg(F.min(F.struct("commit_no", "committed_at")).alias("commit"))
    records = data.read("order_log").select("log_partition", "log_offset", "record_ts")
    timeline = (
        ReaderGroups(commits)
        .for_each(records)
        .unionByName(first_commits, allowMissingColumns=True)
        .withColumns(
            {"from_end": -F.col("log_offset"), "is_record": F.isnotnull("record_ts")}
        )
    )
    return (
        prefix_scan(
            timeline,
            _READER_KEYS,
            "from_end",
            {"commit": F.min},
            OFFSET_SLICES,
            ["is_record"],
        )
        .filter("is_record")
        .select(
            *_READER_KEYS,
            "log_offset",
            "commit.commit_no",
            micros_between("record_ts", "commit.committed_at").alias("delay_micros"),
        )
    )


def order_commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a reader group's offset and count the records replayed."""
    data = Dataset(spark, data_dir)
    commits = data.read("order_commits").distinct()
    scan_input = commits.withColumn("previous", F.struct("commit_no", "next_offset"))
    rewinds = (
        prefix_scan(
            scan_input, _READER_KEYS, "commit_no", {"previous": F.max}, OFFSET_SLICES
        )
        .withColumn("from_offset", F.col("previous.next_offset"))
        .withColumnRenamed("next_offset", "to_offset")
        .filter(F.col("to_offset") < F.col("from_offset"))
        .select(*_READER_KEYS, "commit_no", "committed_at", "from_offset", "to_offset")
    )
    # Offsets have gaps, so count the records below both bounds of a rewind and take the difference.
    bounds = rewinds.withColumn(
        "log_offset", F.explode(F.array("from_offset", "to_offset"))
    )
    records = data.read("order_log").select(
        "log_partition", "log_offset", F.lit(1).alias("below")
    )
    timeline = records.unionByName(bounds, allowMissingColumns=True).withColumn(
        "is_record", F.isnull("commit_no")
    )
    running_counts = prefix_scan(
        timeline,
        ["log_partition"],
        "log_offset",
        {"below": F.sum},
        OFFSET_SLICES,
        ["is_record"],
    )
    sign = F.when(F.col("log_offset") == F.col("from_offset"), 1).otherwise(-1)
    return (
        running_counts.filter(~F.col("is_record"))
        .groupBy(*rewinds.columns)
        .agg(F.sum(sign * F.zeroifnull("below")).alias("n_reread"))
    )
