"""Working space in the cluster's shared checkpoint folder, which outlives any executor."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from chatwarden.sources.folders import Folder

# Writes rows to a working table and returns that table.
Store = Callable[[DataFrame], DataFrame]

_query_workspace: ContextVar[Store | None] = ContextVar("query_workspace", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    own_folder = tempfile.mkdtemp(prefix="chatwarden-")
    atexit.register(shutil.rmtree, own_folder, ignore_errors=True)
    context.setCheckpointDir(own_folder)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below `spark.checkpoint.dir`."""
    return f"{_get_scratch_root(spark)}/chatwarden/{label}-{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once into a scratch table and continue from there.

    This cuts the lineage like `checkpoint()`. A table also tells the planner its true size and
    lets each reader prune columns. It lasts until the enclosing `frees_working_tables` returns,
    and for good if there is none.
    """
    store = _query_workspace.get()
    return (
        store(rows)
        if store
        else _write_and_read(rows, new_scratch_path(rows.sparkSession, label))
    )


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new scratch folder, which is removed when the `with` block ends."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        Folder(spark, path).remove()


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """A function like `materialize`, whose tables are removed when the `with` block ends."""
    numbers = count()
    with working_folder(spark, label) as root:
        yield lambda rows: _write_and_read(rows, f"{root}/{next(numbers)}")


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, for rows that are needed only inside a `with` block."""
    with workspace(rows.sparkSession, label) as store:
        yield store(rows)


def frees_working_tables(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a query store its result and then remove every other table that it materialized."""

    @wraps(query)
    def run(spark: SparkSession, *arguments, **options) -> DataFrame:
        with workspace(spark, query.__name__) as store:
            outer = _query_workspace.set(store)
            try:
                result = query(spark, *arguments, **options)
            finally:
                _query_workspace.reset(outer)
            return materialize(result, query.__name__)

    return run
