"""Run numpy code inside Spark tasks, on chunks of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 512
# Sending a batch to Python keeps several copies of it in memory, all outside the JVM heap.
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "6m"

# The columns of an output batch, each an Arrow array, a numpy array or a list.
Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterable[pa.RecordBatch]


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty Arrow batches, producing rows of `schema`."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    _prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def derive_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    derived_schema: str,
    keep_cols: Sequence[str],
    size_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `keep_cols` plus the columns computed by `func`, as declared in `derived_schema`."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, size_col, chunk_bytes):
            yield [*(chunk[name] for name in keep_cols), *func(chunk)]

    keep_fields = [df.schema[name] for name in keep_cols]
    return map_partitions(
        df,
        process_partition,
        StructType([*keep_fields, *StructType.fromDDL(derived_schema)]),
    )


def iter_chunks(
    batches: Batches, size_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `chunk_bytes` of `size_col`, not counting their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[size_col]).fill_null(0).to_numpy() + np.int64(
            _ROW_BYTES
        )
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(sizes)]
        ):
            yield batch.slice(start, stop - start)


def _prepare_workers(spark: SparkSession) -> None:
    """Configure Python workers to import this package from a checkout and limit threads and memory.

    Existing session settings are preserved.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys([*existing_paths, str(Path(__file__).resolve().parents[2])])
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
