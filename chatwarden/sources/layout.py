"""File discovery and per-file missing column validation for Parquet tables.

By default, Spark skips files in non-partition subfolders and reads a missing column as null.
For a rule log, either would silently remove blocks and bans. This module gives every column a
sentinel default that never occurs in real data, which Spark fills in only if a file lacks it.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Sentinels that indicate a missing column. They sort above real values, so the min/max statistics
# in the Parquet footer let Spark skip files that have the column.
_MISSING_COLUMN_SENTINELS = {
    "int": "2147483629",
    "bigint": "9223372036854775783L",
    "string": "'\U0010fffd absent column'",
    "timestamp": "TIMESTAMP_LTZ '9876-05-04 03:02:01.234567Z'",
}


class MissingColumnsError(ValueError):
    """An input is missing declared columns, which Spark would silently read as nulls."""


@dataclass(frozen=True)
class TableFiles:
    """A table's `files`, the reader `options` needed to load them all, and its raw DataFrame."""

    schema: StructType
    files: list[str]
    options: dict[str, str]
    stored: DataFrame

    @classmethod
    def find(
        cls, spark: SparkSession, location: str, schema: StructType
    ) -> "TableFiles":
        """Discover a table's files. The schema may include `name=value` partition columns."""
        options = {"recursiveFileLookup": "true"}
        raw_df = _open(spark, location, options)
        if raw_df is None:
            return cls(schema, [], options, spark.read.schema(schema).parquet())
        files = raw_df.inputFiles()
        if missing := [name for name in schema.names if name not in raw_df.columns]:
            options = {"basePath": location}
            raw_df = _open(spark, location, {})
            is_partitioned = raw_df is not None and set(missing) <= set(raw_df.columns)
            if not is_partitioned or len(raw_df.inputFiles()) < len(files):
                raise MissingColumnsError(
                    f"{location} lacks the columns {', '.join(missing)}"
                )
        return cls(schema, files, options, raw_df)

    def read(self, selected_files: Collection[str] | None = None) -> DataFrame:
        """Validate and read `selected_files`, or all files by default."""
        files = self.files if selected_files is None else selected_files
        # A single-file table was already validated when its schema was inferred.
        if files and len(self.files) > 1:
            self._check(files)
        if selected_files is None and self.stored.schema == self.schema:
            return self.stored
        return self._read_as(self.schema, files).select(*self.schema.names)

    def _read_as(self, schema: StructType, files: Collection[str]) -> DataFrame:
        reader = self.stored.sparkSession.read.schema(schema).options(**self.options)
        return reader.parquet(*map(unquote, files))

    def _check(self, files: Collection[str]) -> None:
        """Scan for sentinels on the executors and raise if found. Usually reads only footers."""
        df = self._read_as(with_sentinel_defaults(self.schema), files)
        column_checks = (
            df.filter(_is_column_missing(field)).select(
                "_metadata.file_path", F.lit(field.name)
            )
            for field in self.schema
        )
        if (
            violation := reduce(DataFrame.union, column_checks)
            .orderBy("file_path")
            .first()
        ):
            raise MissingColumnsError("{} lacks the column {}".format(*violation))


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema that reads missing columns as sentinel values instead of nulls."""
    defaults = [{"EXISTS_DEFAULT": _get_sentinel(field)} for field in schema]
    fields = zip(schema, defaults, strict=True)
    return StructType(
        [StructField(f.name, f.dataType, metadata=default) for f, default in fields]
    )


def fail_on_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore the plain schema of rows read with sentinel defaults, failing lazily on a sentinel."""
    missing_column = F.coalesce(
        *(F.when(_is_column_missing(field), field.name) for field in schema)
    )
    message = F.concat(
        "_metadata.file_path", F.lit(" lacks the column "), missing_column
    )
    validated_df = df.filter(F.assert_true(missing_column.isNull(), message).isNull())
    # Wrapping each column in a function strips its default, which outputs must not inherit.
    return validated_df.select(*(F.coalesce(name).alias(name) for name in schema.names))


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _is_column_missing(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_get_sentinel(field))


def _open(
    spark: SparkSession, location: str, options: dict[str, str]
) -> DataFrame | None:
    """Read a table with the schema inferred from one file, or return None if no file is found."""
    try:
        return spark.read.options(**options).parquet(location)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
