"""Community detection using the Louvain method (Blondel et al., 2008).

The objective is the constant Potts model (Traag et al., 2011): a community's edge weight per pair
of members must exceed a fixed density. Unlike modularity, it does not merge ever larger groups as
the graph grows, and a hub connected to every node cannot collapse them into one community.
Nodes, communities and edges stay on the executors; only the small hub table may be broadcast.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.operators.convergence import require_convergence
from chatwarden.operators.frames import lookup_join, hint_shuffle_join
from chatwarden.sources.scratch import materialize, workspace

# Move only a sample of nodes per sweep, or two neighbours could swap communities indefinitely.
_MOVE_PROBABILITY = 0.7
# Nodes joining a community in the same sweep also incur a penalty for the pairs among them. Moves
# are throttled so the gain covers this multiple of that penalty, or all nodes would join a hub.
_CROWDING_MARGIN = 4
# Salt a node's candidates with one bucket per this many edges, so a hub does not skew one task.
_EDGES_PER_SALT_BUCKET = 256


def find_communities(
    edges: DataFrame, density: float, tolerance: float = 0.02, max_sweeps: int = 200
) -> DataFrame:
    """Return `(node, community)` for bidirectional `(node, neighbour, weight)` edges.

    Moves nodes and then merges communities until neither can gain more than `tolerance` times the
    total edge weight. Raises `ConvergenceError` if it does not converge within `max_sweeps`.
    """
    sweeps = count()
    with workspace(edges.sparkSession, "louvain") as checkpoint:

        def move_nodes(graph: DataFrame, assignment: DataFrame) -> DataFrame:
            """Run the local moving phase on a `(node, size, community)` assignment."""
            hubs = checkpoint(_find_hubs(graph))
            for sweep in sweeps:
                require_convergence("community detection", sweep, max_sweeps)
                proposals = checkpoint(
                    _with_best_candidate(graph, hubs, assignment, density)
                )
                assignment = checkpoint(
                    _apply_sampled_moves(proposals, density, seed=sweep)
                )
                if (
                    proposals.agg(F.zeroifnull(F.sum("advantage"))).first()[0]
                    <= gain_threshold
                ):
                    return assignment

        edges = group_edges = checkpoint(edges)
        gain_threshold = tolerance * edges.agg(F.zeroifnull(F.sum("weight"))).first()[0]
        nodes = (
            edges.select("node").distinct().withColumn("size", F.lit(1).cast("bigint"))
        )
        membership = groups = _assign_singleton_communities(checkpoint(nodes))
        while _merge_gain(group_edges, groups, density) > gain_threshold:
            reassigned = move_nodes(group_edges, groups)
            membership = checkpoint(_relabel(membership, "community", reassigned))
            group_edges = checkpoint(_contract_graph(group_edges, reassigned))
            groups = _assign_singleton_communities(
                reassigned.groupBy("community").sum("size").toDF("node", "size")
            )
        # The loop moves whole groups, so finish with a refinement pass over individual nodes.
        return materialize(
            move_nodes(edges, membership).select("node", "community"), "communities"
        )


def _assign_singleton_communities(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("community", F.col("node"))


def _relabel(df: DataFrame, node_col: str, assignment: DataFrame) -> DataFrame:
    """Replace the node in `node_col` with its community."""
    labels = assignment.select(
        F.col("node").alias(node_col), F.col("community").alias("_label")
    )
    joined = lookup_join(df, hint_shuffle_join(labels), [node_col], "inner")
    return joined.withColumn(node_col, F.col("_label")).drop("_label")


def _contract_graph(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Contract each community into one node, summing edge weights and dropping self-loops."""
    return (
        _relabel(_relabel(edges, "node", assignment), "neighbour", assignment)
        .filter(F.col("node") != F.col("neighbour"))
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )


def _merge_gain(edges: DataFrame, groups: DataFrame, density: float) -> float:
    """Sum the positive objective gains from merging each pair of adjacent groups."""
    for endpoint in ("node", "neighbour"):
        sizes = groups.select("node", "size").toDF(endpoint, f"{endpoint}_size")
        edges = lookup_join(edges, hint_shuffle_join(sizes), [endpoint])
    gain = F.col("weight") - density * F.col("node_size") * F.col("neighbour_size")
    return edges.filter(gain > 0).agg(F.zeroifnull(F.sum(gain))).first()[0]


def _find_hubs(edges: DataFrame) -> DataFrame:
    """Return `(hub, n_lanes)` for the few high-degree nodes that need multiple salt buckets."""
    n_buckets = F.ceil(F.count("*") / _EDGES_PER_SALT_BUCKET).alias("n_lanes")
    return (
        edges.groupBy(F.col("node").alias("hub"))
        .agg(n_buckets)
        .filter(F.col("n_lanes") > 1)
    )


def _with_salt_bucket_count(df: DataFrame, hubs: DataFrame) -> DataFrame:
    return (
        df.join(hubs, F.col("node") == F.col("hub"), "left")
        .fillna(1, ["n_lanes"])
        .drop("hub")
    )


def _candidate_communities(
    edges: DataFrame, hubs: DataFrame, assignment: DataFrame
) -> DataFrame:
    """Sum each node's edge `weight` per candidate `option`: its own or a neighbour's community.

    This aggregation and the subsequent candidate selection share one shuffle by `node` and `lane`.
    """
    sizes = assignment.groupBy("community").agg(F.sum("size").alias("option_size"))
    neighbour_communities = lookup_join(
        assignment, hint_shuffle_join(sizes), ["community"]
    ).select(
        F.col("node").alias("neighbour"),
        F.col("community").alias("option"),
        "option_size",
    )
    candidate_edges = (
        edges.select("node", "neighbour", "weight")
        .union(assignment.select("node", "node", F.lit(0.0)))
        .join(hint_shuffle_join(neighbour_communities), "neighbour")
    )
    return (
        _with_salt_bucket_count(candidate_edges, hubs)
        .withColumn("lane", F.pmod(F.xxhash64("option"), F.col("n_lanes")))
        .repartition("node", "lane")
        .groupBy("node", "lane", "option", "option_size")
        .agg(F.sum("weight").alias("weight"))
    )


def _with_best_candidate(
    edges: DataFrame, hubs: DataFrame, assignment: DataFrame, density: float
) -> DataFrame:
    """Add each node's best `option` among its own and its neighbours' communities, and its `gain`.

    `advantage` is the improvement in gain over staying in the current community.
    """
    salt_buckets = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    salted_nodes = _with_salt_bucket_count(assignment, hubs).select(
        "node", "size", "community", salt_buckets.alias("lane")
    )
    is_current = F.col("option") == F.col("community")
    n_other_members = F.col("option_size") - F.when(
        is_current, F.col("size")
    ).otherwise(0)
    # Round so that floating-point summation order does not affect tie-breaking.
    gain = F.round(F.col("weight") - density * F.col("size") * n_other_members, 6)
    return (
        _candidate_communities(edges, hubs, assignment)
        .join(hint_shuffle_join(salted_nodes), ["node", "lane"])
        .groupBy("node", "size", "community")
        .agg(
            F.max(
                F.struct(gain.alias("gain"), is_current.alias("stays"), "option")
            ).alias("best"),
            (F.max(gain) - F.max(F.when(is_current, gain))).alias("advantage"),
        )
        .select("node", "size", "community", "best.*", "advantage")
    )


def _apply_sampled_moves(proposals: DataFrame, density: float, seed: int) -> DataFrame:
    """Apply a pseudo-random sample of the proposed moves and return the new assignment."""
    incoming_sizes = (
        proposals.filter(~F.col("stays"))
        .groupBy("option")
        .agg(F.sum("size").alias("crowd"))
    )
    crowding_cost = density * F.col("size") * (F.col("crowd") - F.col("size"))
    random_draw = F.xxhash64("node", F.lit(str(seed))) / 2.0**64 + 0.5
    should_move = (random_draw < _MOVE_PROBABILITY) & (
        random_draw * _CROWDING_MARGIN * crowding_cost <= F.col("gain")
    )
    community = F.when(should_move, F.col("option")).otherwise(F.col("community"))
    joined = lookup_join(proposals, hint_shuffle_join(incoming_sizes), ["option"])
    return joined.select("node", "size", community.alias("community"))
