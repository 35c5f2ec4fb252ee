"""Connected components and shortest paths on graphs stored as edge tables.

Each iteration uses only joins and partial aggregations, so a high-degree node's edges are never
collected in one task. Results are checkpointed to a scratch table, so losing an executor costs at
most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.operators.frames import lookup_join
from chatwarden.sources.outputs import AppendTable
from chatwarden.sources.scratch import materialize, working_folder, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each non-isolated node in a two-column edge table.

    The component ID is its smallest node. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) shorten chains geometrically, so even
    very long chains converge in a few iterations.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    with workspace(edges.sparkSession, "stars") as store:
        stars = store(oriented.filter(F.col("high") != F.col("low")).distinct())
        while not _is_star_forest(stars):
            stars = store(_small_star(_large_star(stars)))
        components = stars.union(stars.select("low", "low").distinct()).toDF(
            "node", "component"
        )
        return materialize(components, "components")


def _lowest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    joined = lookup_join(edges, _lowest_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    joined = lookup_join(edges, _lowest_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select("high", F.explode(F.array("high", "low")).alias("node"))
    is_inner = F.bool_or(F.col("node") == F.col("high")) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def nearest_sources(
    edges: DataFrame, sources: DataFrame, n_buckets: int = 32
) -> DataFrame:
    """Return `(node, hops, source)` for each reachable node, breaking ties by smallest source.

    `edges` has columns `node` and `neighbour` and lists every edge in both directions; `sources`
    has one row per `node`. The breadth-first search runs one iteration per hop, with no depth
    limit. Edges are written once into `n_buckets` partitions, and each iteration reads only the
    partitions containing its frontier.
    """
    spark = edges.sparkSession
    bucket = F.pmod(F.hash("node"), F.lit(n_buckets)).alias("bucket")
    initial_frontier = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    edges = edges.select("node", "neighbour", bucket)
    with working_folder(spark, "search") as folder:
        levels = AppendTable(spark, f"{folder}/levels", initial_frontier.schema)
        bucketed_edges = AppendTable(spark, f"{folder}/edges", edges.schema, ["bucket"])
        levels.append(0, initial_frontier)
        bucketed_edges.append(0, edges.hint("rebalance", "bucket"))
        edges = bucketed_edges.read()
        for hops in count():
            frontier = levels.read([hops])
            frontier_buckets = [
                row.bucket for row in frontier.select(bucket).distinct().collect()
            ]
            if not frontier_buckets:
                return materialize(levels.read(), "distances")
            neighbours = _expand_frontier(
                edges.filter(F.col("bucket").isin(frontier_buckets)), frontier
            )
            # In an undirected graph, an already visited neighbour is at most one level back.
            recently_visited = levels.read(range(max(hops - 1, 0), hops + 1))
            levels.append(hops + 1, neighbours.join(recently_visited, "node", "anti"))


def _expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    return (
        lookup_join(edges, frontier, ["node"], "inner")
        .groupBy(F.col("neighbour").alias("node"))
        .agg((F.min("hops") + 1).alias("hops"), F.min("source").alias("source"))
    )
