"""Assign offsets to new records and append them to a file-based log or a topic."""

import hashlib
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatwarden.operators.scans import OFFSET_SLICES, prefix_scan
from chatwarden.sources import topics
from chatwarden.sources.folders import Folder
from chatwarden.sources.inputs import read_log
from chatwarden.sources.outputs import AppendTable
from chatwarden.sources.schemas import LOG


class LogWriter:
    """Appends loads to `table`, assigning contiguous offsets within each partition.

    `read_full_log` reads the entire log, which may include records outside the table. It is called
    once, and only to look up partitions missing from the previous load.
    """

    def __init__(self, table: AppendTable, read_full_log: Callable[[], DataFrame]):
        self._table = table
        self._whole_log = read_full_log
        self._ends: dict[int, int] = {}

    def append(
        self, load_id: int, records: DataFrame, order: str, partitions: Collection[int]
    ) -> None:
        """Idempotently append records to the given partitions, ordered by BIGINT column `order`.

        `records` is read twice, so it should be materialized.
        """
        unit_counts = records.withColumn("log_offset", F.lit(1).cast("bigint"))
        numbered = prefix_scan(
            unit_counts, ["log_partition"], order, {"log_offset": F.sum}, OFFSET_SLICES
        )
        base_offsets = self._ends_before(load_id, partitions)
        base_offset_map = F.create_map(
            *(F.lit(n).cast("bigint") for pair in base_offsets.items() for n in pair)
        )
        offset = base_offset_map[F.col("log_partition")] + F.zeroifnull("log_offset")
        self._table.append(load_id, numbered.withColumn("log_offset", offset))

    def _ends_before(self, load_id: int, partitions: Collection[int]) -> dict[int, int]:
        if (
            previous_load_id := next(self._table.loads_before(load_id), None)
        ) is not None:
            self._ends |= end_offsets(self._table.read([previous_load_id]))
        if not self._ends.keys() >= set(partitions):
            self._ends = dict.fromkeys(partitions, 0) | end_offsets(self._whole_log())
        return self._ends


def end_offsets(log: DataFrame) -> dict[int, int]:
    """Return the end offset (last offset + 1) of each log partition."""
    return dict(log.groupBy("log_partition").agg(F.max("log_offset") + 1).collect())


class Destination:
    """A file-based log or topic used as a sink by the job whose output directory is `output`.

    For a file-based log, each load is written exactly once to a job-specific subdirectory. For a
    topic, loads are staged under `output` and then published at least once: after a crash during
    publishing, a restart resends the load with the same offsets in its headers.
    """

    def __init__(
        self, spark: SparkSession, location: str, output: str, schema: StructType = LOG
    ):
        self._spark = spark
        self._location = location
        self._output = output
        if topics.is_topic(location):
            # The broker assigns the actual offsets, so the job only needs to count its own records.
            self.appended = AppendTable(spark, f"{output}/outgoing", schema)
            self._writer = LogWriter(self.appended, self.appended.read)
        else:
            job_id = hashlib.sha256(Folder(spark, output).uri().encode()).hexdigest()[
                :16
            ]
            self.appended = AppendTable(spark, f"{location}/from-{job_id}", schema)
            self._writer = LogWriter(self.appended, self.read)

    def read(self) -> DataFrame:
        """Read all records in the destination, including those from other producers."""
        return read_log(self._spark, self._location)

    def append(
        self, load_id: int, records: DataFrame, order: str, partitions: Collection[int]
    ) -> None:
        """Append a load using `LogWriter`, skipping it if it was already written."""
        self._writer.append(load_id, records, order, partitions)
        sent_marker = Folder(self._spark, f"{self._output}/receipts/{load_id}")
        if topics.is_topic(self._location) and not sent_marker.exists():
            topics.send(topics.from_log(self.appended.read([load_id])), self._location)
            sent_marker.create()
