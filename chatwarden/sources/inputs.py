"""Batch and streaming readers that enforce each input's declared schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatwarden.sources import topics
from chatwarden.sources.folders import Folder
from chatwarden.sources.layout import (
    TableFiles,
    fail_on_missing_columns,
    with_sentinel_defaults,
)
from chatwarden.sources.schemas import LOG, TABLES

BATCH_SIZE_CONF_KEY = "spark.chatwarden.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 1024**3

_MIN_BYTES_PER_TASK = 64 * 1024
_ROW_GROUP_BYTES = 128 * 1024**2


def repartition_for_parallelism(
    df: DataFrame, files: Sequence[str] | None = None
) -> DataFrame:
    """Repartition a DataFrame across all cores if its file count would leave most of them idle.

    A file may be a single row group, which only one task can read, so this counts files rather
    than splits. The shuffle is skipped if there is too little data per core to justify it, or if
    the files are large enough to contain a row group for every core.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles() if files is None else files
    if 2 * len(files) >= cores:
        return df
    total_bytes = sum(Folder(spark, unquote(file)).size() for file in files)
    should_repartition = (
        cores * _MIN_BYTES_PER_TASK <= total_bytes < cores * _ROW_GROUP_BYTES
    )
    return df.repartition(cores) if should_repartition else df


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or a folder recursively, with a declared schema.

    Raises `MissingColumnsError` if any file is missing a column.
    """
    table = TableFiles.find(spark, location, schema)
    return repartition_for_parallelism(table.read(), table.files)


def stream_table(
    spark: SparkSession, location: str, schema: StructType, split_backlog: bool = True
) -> DataFrame:
    """Stream a Parquet file or folder from the beginning, failing if a file is missing a column.

    A backlog is split into micro-batches of bounded size. Files written together have no defined
    order, so jobs that rely on arrival order must disable `split_backlog`.
    """
    table = TableFiles.find(spark, location, schema)
    reader = spark.readStream.schema(with_sentinel_defaults(schema)).options(
        **table.options
    )
    if split_backlog:
        batch_size = spark.conf.get(BATCH_SIZE_CONF_KEY, str(DEFAULT_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", batch_size)
    if Folder(spark, location).is_file():
        # The file stream source requires a folder or a glob, so use a glob matching only this file.
        parent, separator, file_name = location.rpartition("/")
        location = f"{parent}{separator}{{{file_name}}}"
    return repartition_for_parallelism(
        fail_on_missing_columns(reader.parquet(location), schema), table.files
    )


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read a log's current contents as a batch, from Parquet or a Kafka topic."""
    if topics.is_topic(location):
        options = topics.read_options(location, spark.sparkContext.defaultParallelism)
        return topics.to_log(spark.read.load(format=topics.FORMAT, **options))
    return read_table(spark, location, LOG)


def stream_log(
    spark: SparkSession, location: str, split_backlog: bool = True
) -> DataFrame:
    """Stream a log from its earliest offsets.

    Kafka preserves order, so a topic's backlog is always split into micro-batches.
    """
    if topics.is_topic(location):
        options = topics.stream_options(location, spark.sparkContext.defaultParallelism)
        return topics.to_log(spark.readStream.load(format=topics.FORMAT, **options))
    return stream_table(spark, location, LOG, split_backlog)


def union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union several logs, tagging each row with its source in `log_name`."""
    tagged_logs = [
        df.select(F.lit(name).alias("log_name"), "*") for name, df in logs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_logs)


@dataclass(frozen=True)
class Dataset:
    """A root folder containing each input table as a `<name>.parquet` file or folder."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        """Return the paths of several tables, in the order given."""
        return [self.path(table) for table in tables]

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(table), TABLES[table])

    def read_logs(self, *log_names: str) -> DataFrame:
        """Read and union several logs, tagging each row with its source in `log_name`."""
        return union_logs({name: self.read(name) for name in log_names})
