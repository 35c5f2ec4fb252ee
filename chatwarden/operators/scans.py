"""Running aggregates and as-of lookups over groups of any size.

A window processes each group in one task, which fails on skewed keys such as a log partition or a
bot with a third of all rows. A sliced scan splits each group into slices of adjacent positions,
aggregates each slice, scans the much smaller set of totals, and seeds each slice with the total of
all preceding slices. No window then spans more than one slice of rows, or one group's slice totals.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatwarden.sources.scratch import Store, materialize

# Slice widths in bits of the position column, one per level, finest first.
# 16,384 offsets per slice, and about a million slice totals per second-level slice.
OFFSET_SLICES = (14, 20)
# For microsecond positions: about one second per slice, and about one day per second-level slice.
TIME_SLICES = (20, 16)
# A plain window, for groups that are known to be small.
UNSLICED = ()

# An aggregate that can also merge its own partial results: `F.min`, `F.max` or `F.sum`.
AggregateFn = Callable[[str], Column]


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, AggregateFn],
    slice_bits: Sequence[int],
    tiebreak: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Replace each column in `aggregates` with its aggregate over the group's preceding rows.

    Rows are ordered by `position_col`, a non-null BIGINT, and then by `tiebreak`. If `inclusive`
    is set, the current row is included. A sliced scan reads `df` twice, so materialize inputs
    that are expensive to compute.
    """
    slice_col = f"_slice_{len(slice_bits)}"
    group_cols = [*keys, slice_col] if slice_bits else keys
    if slice_bits:
        df = df.withColumn(slice_col, F.shiftright(position_col, slice_bits[0]))
        slice_totals = df.groupBy(*group_cols).agg(*_build_agg_exprs(aggregates))
        seeds = prefix_scan(slice_totals, keys, slice_col, aggregates, slice_bits[1:])
        # A seed row has a null position, so it sorts first in its slice.
        df = df.unionByName(seeds, allowMissingColumns=True)
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(position_col, *tiebreak)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    running_aggs = {
        name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()
    }
    return (
        df.withColumns(running_aggs).filter(F.isnotnull(position_col)).drop(slice_col)
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, AggregateFn],
    inclusive: bool = False,
) -> DataFrame:
    """For each distinct key and `time_col` in `probes`, aggregate the key's earlier `events`.

    If `inclusive` is set, events with the same timestamp are included. Taking the maximum of a
    struct whose first field is the event time gives the latest event, as in an as-of join.
    """
    flagged_probes = probes.select(*keys, time_col, F.lit(True).alias("_asked"))
    per_timestamp = (
        events.select(*keys, time_col, *aggregates)
        .unionByName(flagged_probes, allowMissingColumns=True)
        .groupBy(*keys, F.unix_micros(time_col).alias("_micros"))
        .agg(F.bool_or("_asked").alias("_asked"), *_build_agg_exprs(aggregates))
    )
    return (
        prefix_scan(
            per_timestamp, keys, "_micros", aggregates, TIME_SLICES, inclusive=inclusive
        )
        .filter("_asked")
        .select(*keys, F.timestamp_micros("_micros").alias(time_col), *aggregates)
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by the unique BIGINT `position_col`."""
    unit_counts = df.withColumn(output_col, F.lit(1).cast("bigint"))
    return prefix_scan(
        unit_counts,
        keys,
        position_col,
        {output_col: F.sum},
        OFFSET_SLICES,
        inclusive=True,
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    store: Store,
) -> DataFrame:
    """Add the sum of `value` over all preceding rows, ordered by columns of any type."""
    # After a range sort, the generated IDs follow row order, with gaps between partitions.
    added_cols = {
        "_position": F.monotonically_increasing_id(),
        "_group": F.lit(0),
        output_col: value,
    }
    ordered = store(df.orderBy(*order_cols).withColumns(added_cols))
    totals = prefix_scan(
        ordered, ["_group"], "_position", {output_col: F.sum}, OFFSET_SLICES
    )
    return totals.fillna(0, [output_col]).drop("_group", "_position")


def add_global_row_number(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a 1-based row number across all rows, ordered by a column of any type."""
    numbered = add_exclusive_prefix_sum(
        df, [order_col], F.lit(1), output_col, partial(materialize, label="ordered")
    )
    return numbered.withColumn(output_col, F.col(output_col) + 1)


def _build_agg_exprs(aggregates: Mapping[str, AggregateFn]) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
