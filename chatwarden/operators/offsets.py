"""Filters for resuming a log from saved offsets. `next_offset` is the first unread offset."""

from collections.abc import Callable
from operator import ge, le

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Above this many partitions, adjacent partitions share a bound in the pushdown filter.
_MAX_PUSHED_BOUNDS = 256


def is_pending() -> Column:
    """Return whether a record is at or after its `next_offset`, or `next_offset` is null."""
    return F.isnull("next_offset") | (F.col("log_offset") >= F.col("next_offset"))


def prune_consumed_offsets(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Push down a filter to skip row groups before each `(log_partition, next_offset)` position.

    This is only an I/O optimisation: callers must still filter records with `is_pending`.
    """
    return log.filter(_build_pushdown_filter(positions, "next_offset", F.min, ge))


def prune_after_end_offsets(log: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Push down a best-effort filter to skip data after each `(log_partition, last_offset)`."""
    return log.filter(_build_pushdown_filter(end_offsets, "last_offset", F.max, le))


def _build_pushdown_filter(
    bounds: DataFrame,
    offset_col: str,
    merge_bounds: Callable[[str], Column],
    compare: Callable[[Column, int], Column],
) -> Column:
    """Build an offset predicate from literals, since only those are pushed down to the scan.

    Partitions missing from `bounds` are not filtered.
    """
    partition = F.col("log_partition")
    ranges = bounds.select(partition, partition, offset_col).take(
        _MAX_PUSHED_BOUNDS + 1
    )
    if len(ranges) > _MAX_PUSHED_BOUNDS:
        (span,) = bounds.agg(F.max(partition) - F.min(partition)).first()
        is_contiguous = F.count("*") == F.max(partition) - F.min(partition) + 1
        grouped = bounds.groupBy(F.floor(partition / (span // _MAX_PUSHED_BOUNDS + 1)))
        bound = F.when(is_contiguous, merge_bounds(offset_col)).alias(offset_col)
        ranges = (
            grouped.agg(F.min(partition), F.max(partition), bound).dropna().collect()
        )

    def build_predicate(sorted_ranges: list[Row]) -> Column:
        """Build a binary search predicate to limit the number of comparisons per record."""
        low, high, offset = sorted_ranges[len(sorted_ranges) // 2][-3:]
        if len(sorted_ranges) == 1:
            return (
                (partition < low)
                | (partition > high)
                | compare(F.col("log_offset"), offset)
            )
        left = sorted_ranges[: len(sorted_ranges) // 2]
        right = sorted_ranges[len(sorted_ranges) // 2 :]
        return ((partition < low) & build_predicate(left)) | (
            (partition >= low) & build_predicate(right)
        )

    return build_predicate(sorted(ranges)) if ranges else F.lit(True)
