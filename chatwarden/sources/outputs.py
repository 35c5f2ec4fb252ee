"""Output tables that a failed or rerun job cannot corrupt.

Every write goes to a hidden staging folder and is published with a single rename, so readers never
see partial output. Like Spark's own streaming checkpoints, this requires a file system with atomic
folder renames. This module never deletes data; superseded folders are left to the retention policy.
"""

import logging
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from chatwarden.sources.folders import Folder
from chatwarden.sources.schemas import BIGINT

logger = logging.getLogger(__name__)

COMPACTION_INTERVAL_CONF_KEY = "spark.chatwarden.loadsPerDigest"
DEFAULT_COMPACTION_INTERVAL = 20

_TIERS = ("snapshots", "digests", "changes")

T = TypeVar("T")

# A callback that writes its output to the given folder path.
Writer = Callable[[str], None]


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _write_to_staging(spark: SparkSession, parent: str, write: Writer) -> Folder:
    staging = Folder(spark, f"{parent}/_staging-{uuid.uuid4().hex}")
    write(staging.path)
    return staging


def replace_folders(spark: SparkSession, output: str, **writers: Writer) -> None:
    """Stage each writer's output, then promote it to `<output>/<name>`.

    Existing data stays in place until all writes complete, so the writers may read from it. A
    single rename then commits the whole run. If the job fails while swapping the folders,
    `promote_committed_folders` completes the swap. Old data is kept in `<output>/_replaced`.
    """
    promote_committed_folders(spark, output)

    def write_all(path: str) -> None:
        run_concurrently(
            spark,
            *(partial(write, f"{path}/{name}") for name, write in writers.items()),
        )

    committed = Folder(spark, f"{output}/_committed/{uuid.uuid4().hex}")
    _write_to_staging(spark, output, write_all).move_to(committed)
    promote_committed_folders(spark, output)
    committed.remove()


def promote_committed_folders(spark: SparkSession, output: str) -> None:
    """Move committed folders to their final paths. Call before a job reads its own output."""
    committed = Folder(spark, f"{output}/_committed")
    for run_id in committed.names() if committed.exists() else []:
        for name in Folder(spark, f"{committed.path}/{run_id}").names():
            target = Folder(spark, f"{output}/{name}")
            if target.exists():
                target.move_to(Folder(spark, f"{output}/_replaced/{name}-{run_id}"))
            Folder(spark, f"{committed.path}/{run_id}/{name}").move_to(target)
            logger.info("wrote %s", target.path)


def replace_tables(output: str, **tables: DataFrame) -> DataFrame:
    """Overwrite each table at `<output>/<name>`, then read back and return the first one."""
    first_name, first_df = next(iter(tables.items()))
    spark = first_df.sparkSession
    replace_folders(
        spark, output, **{name: table.write.parquet for name, table in tables.items()}
    )
    return spark.read.schema(first_df.schema).parquet(f"{output}/{first_name}")


class AppendTable:
    """An append-only Parquet table of loads at `<path>/load=<n>`, each written at most once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._columns = schema.names
        self._partition_by = partition_by
        data_fields = [field for field in schema if field.name not in partition_by]
        partition_fields = [
            StructField("load", BIGINT),
            *(schema[name] for name in partition_by),
        ]
        self._stored_schema = StructType(data_fields + partition_fields)
        Folder(spark, path).create()

    def folder(self, load_id: int) -> Folder:
        """Return a load's folder, which exists if and only if the load is committed."""
        return Folder(self._spark, f"{self.path}/load={load_id}")

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        names = Folder(self._spark, self.path).names()
        return sorted(
            int(name.removeprefix("load="))
            for name in names
            if name.startswith("load=")
        )

    def loads_before(self, load_id: int) -> Iterator[int]:
        """Yield committed IDs below `load_id`, newest first. Consecutive IDs need no listing."""
        while self.folder(load_id - 1).exists():
            load_id -= 1
            yield load_id
        yield from (
            earlier_id for earlier_id in reversed(self.loads()) if earlier_id < load_id
        )

    def next_load(self) -> int:
        """Return the highest committed load ID plus one, or 0 if there are no loads."""
        return max(self.loads(), default=-1) + 1

    def append(self, load_id: int, df: DataFrame) -> bool:
        """Write a load unless it already exists, and return whether it was written."""
        target = self.folder(load_id)
        if target.exists():
            logger.info("skipped %s, which is stored already", target.path)
            return False
        writer = df.select(*self._columns).write.partitionBy(*self._partition_by)
        _write_to_staging(self._spark, self.path, writer.parquet).move_to(target)
        logger.info("wrote %s", target.path)
        return True

    def read(self, load_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        paths = (
            [self.path]
            if load_ids is None
            else [f"{self.path}/load={load_id}" for load_id in load_ids]
        )
        reader = self._spark.read.schema(self._stored_schema)
        df = (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.select(*self._columns)

    def stream(self) -> DataFrame:
        """Stream the table from its first load, in micro-batches of whole loads."""
        df = self._spark.readStream.schema(self._stored_schema).parquet(self.path)
        return df.select(*self._columns)


class MergedTable:
    """A keyed merge-on-read table that upserts each numbered load at most once.

    `combine` reduces rows of the table's schema to one per key, and must give the same result
    regardless of how rows are split into loads. A load stores only its own changes, which `read`
    merges. Every `fold_every` loads, the accumulated changes are compacted into one delta (a
    digest). The full table is rewritten only once the changes are as large as its latest snapshot,
    so write cost is proportional to the volume of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        fold_every: int | None = None,
    ):
        self._columns = schema.names
        self._combine = combine
        self._fold_every = fold_every or int(
            spark.conf.get(
                COMPACTION_INTERVAL_CONF_KEY, str(DEFAULT_COMPACTION_INTERVAL)
            )
        )
        self._tiers = [AppendTable(spark, f"{path}/{tier}", schema) for tier in _TIERS]

    @staticmethod
    def exists_at(spark: SparkSession, path: str) -> bool:
        """Return whether a merged table exists at `path`."""
        return Folder(spark, f"{path}/{_TIERS[0]}").exists()

    def merge(self, load_id: int, df: DataFrame) -> bool:
        """Upsert a load unless it was already merged, and return whether it was new.

        New load IDs must be strictly increasing.
        """
        if any(tier.folder(load_id).exists() for tier in self._tiers):
            logger.info("skipped load %d, which is merged already", load_id)
            return False
        live_loads = self._live_loads()
        if any(
            live_id > load_id
            for load_ids in live_loads.values()
            for live_id in load_ids
        ):
            raise ValueError(f"load {load_id} comes after a load with a higher number")
        snapshots, digests, changes = self._tiers
        snapshot_size, *change_sizes = (
            sum(t.folder(n).size() for n in live_loads[t]) for t in live_loads
        )
        if sum(change_sizes) >= snapshot_size:
            target, tiers_to_compact = snapshots, self._tiers
        elif len(live_loads[changes]) + 1 >= self._fold_every:
            target, tiers_to_compact = digests, [digests, changes]
        else:
            target, tiers_to_compact = changes, []
        dfs = [
            df.select(*self._columns),
            *(t.read(live_loads[t]) for t in tiers_to_compact if live_loads[t]),
        ]
        return target.append(load_id, self._combine(reduce(DataFrame.union, dfs)))

    def read(self, as_of: float = math.inf) -> DataFrame:
        """Read the table's current state, or its state after load `as_of`."""
        live_loads = self._live_loads(as_of)
        df = _read_tiers(live_loads)
        return self._combine(df) if sum(map(len, live_loads.values())) > 1 else df

    def stored_rows(self, as_of: float = math.inf) -> DataFrame:
        """Return the unmerged rows behind `read`, so callers can filter by key before merging."""
        return _read_tiers(self._live_loads(as_of))

    def live_folders(self) -> list[Folder]:
        """Return the folders in the current table version. All others are superseded."""
        return [
            tier.folder(n)
            for tier, load_ids in self._live_loads().items()
            for n in load_ids
        ]

    def _live_loads(self, as_of: float = math.inf) -> dict[AppendTable, list[int]]:
        """Return the IDs of the latest snapshot, the latest digest after it, and later changes."""
        # List changes first, so a concurrently written digest or snapshot cannot cause a gap.
        changes, digests, snapshots = (
            [load_id for load_id in tier.loads() if load_id <= as_of]
            for tier in reversed(self._tiers)
        )
        live_snapshot = snapshots[-1:]
        live_digest = [
            load_id
            for load_id in digests[-1:]
            if load_id > max(live_snapshot, default=-1)
        ]
        live_changes = [
            load_id
            for load_id in changes
            if load_id > max(live_snapshot + live_digest, default=-1)
        ]
        return dict(
            zip(self._tiers, (live_snapshot, live_digest, live_changes), strict=True)
        )


def _read_tiers(live_loads: dict[AppendTable, list[int]]) -> DataFrame:
    tiers_to_read = [tier for tier, load_ids in live_loads.items() if load_ids] or list(
        live_loads
    )[:1]
    return reduce(
        DataFrame.union, (tier.read(live_loads[tier]) for tier in tiers_to_read)
    )
