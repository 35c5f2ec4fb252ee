"""DataFrame helpers for efficient query plans that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def evaluate_once(
    df: DataFrame, col_name: str, expr: Column | None = None
) -> DataFrame:
    """Prevent predicate pushdown from recomputing a costly column, optionally defined by `expr`.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse or mask each row several times. It does not push filters through a generator.
    """
    return df.withColumn(
        col_name, F.explode_outer(F.array(col_name if expr is None else expr))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits the skewed partitions of the shuffle join, but only if both sides come directly from a
    shuffle and no later step relies on its partitioning. Grouping by `join_keys` just before or
    after the join would silently disable that optimisation. Adding a hash of the keys to the join
    condition gives the join its own partitioning.
    """
    aliases = {name: f"_table_{name}" for name in ("_key_hash", *join_keys)}
    left = df.withColumn("_key_hash", F.xxhash64(*join_keys))
    right = lookup_df.withColumn(
        "_key_hash", F.xxhash64(*join_keys)
    ).withColumnsRenamed(aliases)
    join_conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right, join_conditions, how).drop("_key_hash", *aliases.values())


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join with `df`, so both sides are shuffled regardless of estimated size.

    Every broadcast is collected on the driver first. For a table that grows with the data and is
    joined in every iteration, the total collected is many times its size.
    """
    return df.hint("merge")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies a limit of up to 1,000 before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows in ascending `order_by` order, numbered from 1 in `rank_col`.

    Each task keeps its local top `n`, and only the global top `n` are collected and numbered.
    """
    top_n = df.orderBy(*order_by).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*order_by, F.struct("*").alias("row")))
    )
    ranked = top_n.select(F.posexplode(sorted_rows["row"]).alias("place", "row"))
    return ranked.select((F.col("place") + 1).alias(rank_col), "row.*")
