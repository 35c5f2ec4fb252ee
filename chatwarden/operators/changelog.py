"""Derive current and point-in-time rule state from changelogs.

The record with the highest offset determines a key's state. Point-in-time lookups use the highest
offset among records with a timestamp at or before that time. A key is active only if that record's
value is exactly `true`. Records with a null key are ignored.
"""

from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.operators.frames import lookup_join
from chatwarden.operators.scans import TIME_SLICES, UNSLICED, prefix_scan
from chatwarden.sources import topics
from chatwarden.sources.inputs import read_log
from chatwarden.sources.outputs import MergedTable
from chatwarden.sources.schemas import LOG
from chatwarden.sources.scratch import materialize

# A key with more records than this is a hot key: its full history is never scanned sequentially.
HOT_KEY_THRESHOLD = 1024
_MIN_PAGE_SIZE = 4


def is_rule_enabled(value_col: str = "record_value") -> Column:
    """Check whether a rule value is exactly `true`. `TRUE`, `1` and null all disable a rule."""
    return F.col(value_col).eqNullSafe("true")


def filter_keyed_records(log: DataFrame) -> DataFrame:
    """Return the records with a non-null key."""
    return log.filter(F.isnotnull("record_key"))


def deciding_records(log: DataFrame) -> DataFrame:
    """Return the latest record for each key by offset, with the same columns as `log`.

    Tombstones are retained, so merging the result with older records cannot restore deleted keys.
    """
    non_key_cols = [name for name in log.columns if name != "record_key"]
    return (
        filter_keyed_records(log)
        .groupBy("record_key")
        .agg(F.max_by(F.struct(*non_key_cols), "log_offset").alias("last"))
        .select("record_key", "last.*")
        .select(*log.columns)
    )


def rule_table(
    spark: SparkSession, path: str, compact_every: int | None = None
) -> MergedTable:
    """Return the rule table at `path`. It keeps tombstones, so late records cannot undo deletes."""
    return MergedTable(spark, path, LOG, deciding_records, compact_every)


def is_rule_table(spark: SparkSession, location: str) -> bool:
    """Check whether `location` contains a rule table rather than a changelog."""
    return not topics.is_topic(location) and MergedTable.exists_at(spark, location)


def read_current_rules(spark: SparkSession, location: str) -> DataFrame:
    """Read rule records from a changelog or a rule table. The table avoids a full history scan."""
    if is_rule_table(spark, location):
        return rule_table(spark, location).stored_rows()
    return read_log(spark, location)


def active_keys(log: DataFrame, output_col: str) -> DataFrame:
    """Return the currently active keys as the single column `output_col`."""
    # Comparing two offsets keeps the buffer numeric, so Spark uses hash, not sort, aggregation.
    latest_is_enabled = F.max(F.when(is_rule_enabled(), F.col("log_offset"))) == F.max(
        "log_offset"
    )
    return (
        filter_keyed_records(log)
        .groupBy(F.col("record_key").alias(output_col))
        .agg(latest_is_enabled.alias("is_active"))
        .filter("is_active")
        .select(output_col)
    )


class RuleHistory:
    """The active periods of each changelog key. `key` sets the name of the output key column."""

    def __init__(
        self, log: DataFrame, key: str, hot_key_threshold: int = HOT_KEY_THRESHOLD
    ):
        self._key = key
        self._records = filter_keyed_records(log).withColumnRenamed("record_key", key)
        self._busy_above = hot_key_threshold

    @cached_property
    def _most_records(self) -> int:
        record_counts = self._records.groupBy(self._key).count()
        return record_counts.agg(F.zeroifnull(F.max("count"))).first()[0]

    @property
    def _slices(self) -> tuple[int, ...]:
        return TIME_SLICES if self._most_records > self._busy_above else UNSLICED

    @cached_property
    def _changes(self) -> DataFrame:
        # Without time slices, the aggregation and all later windows reuse a single shuffle by key.
        records = (
            self._records if self._slices else self._records.repartition(self._key)
        )
        latest_per_timestamp = (
            records.groupBy(self._key, F.col("record_ts").alias("changed_at"))
            .agg(
                F.max(F.struct("log_offset", is_rule_enabled().alias("on"))).alias(
                    "own"
                )
            )
            .withColumns(
                {"micros": F.unix_micros("changed_at"), "earlier": F.col("own")}
            )
        )
        was_active = F.col("earlier.on").eqNullSafe(True)
        changes = (
            prefix_scan(
                latest_per_timestamp,
                [self._key],
                "micros",
                {"earlier": F.max},
                self._slices,
            )
            .withColumn("is_active", F.greatest("earlier", "own")["on"])
            .filter(F.col("is_active") != was_active)
            .select(self._key, "changed_at", "is_active")
        )
        return materialize(changes, "rule-changes") if self._slices else changes

    def changes(self) -> DataFrame:
        """Return `(key, changed_at, is_active)` for each activation or deactivation of a key."""
        return self._changes

    def starts(self) -> DataFrame:
        """Return `(key, starts_at)` for each activation of a key."""
        activations = self._changes.filter("is_active")
        return activations.select(self._key, F.col("changed_at").alias("starts_at"))

    def periods(self) -> DataFrame:
        """Return `(key, starts_at, ends_at)` per maximal active period; open ones end at null."""
        changes_with_age = self.changes().withColumns(
            {"age": -F.unix_micros("changed_at"), "ends_at": F.col("changed_at")}
        )
        return (
            prefix_scan(
                changes_with_age, [self._key], "age", {"ends_at": F.min}, self._slices
            )
            .filter("is_active")
            .select(self._key, F.col("changed_at").alias("starts_at"), "ends_at")
        )

    def with_active_since(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add `active_since`: the start of the key's period containing `timestamp_col`, or null.

        A plain range join compares each row with every period of its key, which is quadratic for
        hot keys. Their periods are therefore grouped into a multi-level page index, and each row
        looks up its page one level at a time. In both cases, `df` is scanned once.
        """
        if not self._slices:
            return _join_intervals(df, self.periods(), [self._key], timestamp_col)
        page_size = max(self._busy_above, _MIN_PAGE_SIZE)
        join_keys = [self._key, "_page"]
        # Join only non-empty levels. Spark eliminates a join with an empty side after shuffling
        # the other side, and then no longer splits its skewed partitions.
        widths = [page_size]
        while widths[-1] < self._most_periods:
            widths.append(widths[-1] * page_size)
        df = df.withColumn("_page", F.lit(0).cast("bigint"))
        for outer_width, inner_width in pairwise(reversed(widths)):
            # Keys that are not hot have only page 0, which is the default for unmatched rows.
            pages = (
                self._numbered_periods.filter(F.col("_number") >= inner_width)
                .groupBy(
                    self._key,
                    _page_index(outer_width).alias("_page"),
                    _page_index(inner_width).alias("_inner"),
                )
                .agg(F.min("starts_at"), F.max_by("ends_at", "starts_at"))
                .toDF(*join_keys, "_inner", "starts_at", "ends_at")
            )
            df = _join_intervals(df, pages, join_keys, timestamp_col)
            df = df.withColumn("_page", F.zeroifnull("_inner")).drop(
                "_inner", "active_since"
            )
        periods = self._numbered_periods.withColumn(
            "_page", _page_index(page_size)
        ).drop("_number")
        return _join_intervals(df, periods, join_keys, timestamp_col).drop("_page")

    @cached_property
    def _most_periods(self) -> int:
        return self._numbered_periods.agg(F.zeroifnull(F.max("_number") + 1)).first()[0]

    @cached_property
    def _numbered_periods(self) -> DataFrame:
        periods = self.periods().withColumns(
            {"at": F.unix_micros("starts_at"), "_number": F.lit(1)}
        )
        numbered = prefix_scan(
            periods, [self._key], "at", {"_number": F.sum}, self._slices
        )
        return materialize(numbered.drop("at").fillna(0, ["_number"]), "periods")


def _page_index(width: int) -> Column:
    return F.expr(f"_number DIV {width}")


def _join_intervals(
    df: DataFrame, intervals: DataFrame, join_keys: list[str], timestamp_col: str
) -> DataFrame:
    """Left-join each row to its `[starts_at, ends_at)` interval, whose start is `active_since`."""
    intervals = intervals.withColumnsRenamed(
        {"starts_at": "active_since", "ends_at": "_until"}
    )
    timestamp = F.col(timestamp_col)
    ends_at = F.col("_until")
    in_interval = (F.col("active_since") <= timestamp) & (
        ends_at.isNull() | (timestamp < ends_at)
    )
    return lookup_join(df, intervals, join_keys, condition=in_interval).drop("_until")
