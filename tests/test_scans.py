"""Tests that bucketed prefix scans match the equivalent window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatwarden.operators.scans import (
    OFFSET_SLICES,
    aggregate_as_of,
    add_global_row_number,
    prefix_scan,
)
from tests.support.tables import assert_same_rows, at, make_df_from_columns


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("slices", [(2,), (1, 2, 3), OFFSET_SLICES])
def test_prefix_scan_matches_window_aggregation(spark, slices, inclusive):
    rng = random.Random(2)
    df = make_df_from_columns(
        spark,
        key=rng.choices(["hot", "hot", "cold", None], k=300),
        position=[rng.randint(-40, 40) * rng.choice([1, 1, 2**33]) for _ in range(300)],
        tie=list(range(300)),
        total=rng.choices([None, -1, 1, 5], k=300),
        peak=rng.choices([None, *range(1000)], k=300),
    )
    aggregates = {"total": F.sum, "peak": F.max}
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("position", "tie")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    assert_same_rows(
        prefix_scan(df, ["key"], "position", aggregates, slices, ["tie"], inclusive),
        df.withColumns(
            {
                name: agg_func(name).over(cumulative_window)
                for name, agg_func in aggregates.items()
            }
        ),
    )


@pytest.mark.parametrize(
    ("inclusive", "sums"), [(False, [None, 3, 7]), (True, [3, 7, 7])]
)
def test_aggregate_as_of_returns_one_row_per_distinct_lookup(spark, inclusive, sums):
    times = [at(), at(days=1), at(days=400)]
    events_df = make_df_from_columns(
        spark, key=["k"] * 3, time=[at(), at(), at(days=1)], n=[1, 2, 4]
    )
    lookups_df = make_df_from_columns(spark, key=["k"] * 6, time=times * 2)
    assert_same_rows(
        aggregate_as_of(
            lookups_df, events_df, ["key"], "time", {"n": F.sum}, inclusive
        ),
        [("k", time, total) for time, total in zip(times, sums, strict=True)],
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    words = [f"w{number}" for number in range(500)]
    numbered_df = add_global_row_number(
        make_df_from_columns(spark, word=words), "word", "place"
    )
    assert_same_rows(
        numbered_df,
        [(word, row_number) for row_number, word in enumerate(sorted(words), 1)],
    )
