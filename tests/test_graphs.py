"""Check graph algorithms against exact solutions and synthetic graphs with known structure."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from chatwarden.operators.communities import find_communities
from chatwarden.operators.convergence import ConvergenceError
from chatwarden.operators.graphs import connected_components, nearest_sources
from chatwarden.operators.pagerank import page_rank
from chatwarden.plans.networks import chat_communities, sender_trust_rank
from chatwarden.sources.inputs import Dataset
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    make_chat_message,
    make_df_from_columns,
    make_active_rules,
    collect_tuples,
    write_dataset,
)


def make_edges_df(spark, edges, *column_names):
    return make_df_from_columns(
        spark, **dict(zip(column_names, zip(*edges, strict=True), strict=True))
    )


def exact_ranks(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(1050, leaf) for leaf in range(1000, 1050)]
    edges_df = make_edges_df(
        spark, [*pairwise(chain), *star, *star, (2000, 2000)], "a", "b"
    )
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in range(1000, 1051)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_assigns_nearest_source_and_breaks_ties_by_smallest_id(spark):
    path = list(pairwise("zbcda"))
    edges_df = make_edges_df(
        spark, [*path, *(edge[::-1] for edge in path)], "node", "neighbour"
    )
    nearest_df = nearest_sources(
        edges_df, make_df_from_columns(spark, node=["z", "a", "lonely"])
    )
    sources = [(node, 0, node) for node in ("z", "a", "lonely")]
    assert_same_rows(
        nearest_df, [*sources, ("b", 1, "z"), ("d", 1, "a"), ("c", 2, "a")]
    )


def test_page_rank_converges_on_cycle_with_hub(spark):
    """Rank rotates around the cycle without mixing, which is the worst case for convergence."""
    nodes = list(range(200))
    edges = [(node, (node + 1) % 12 if node < 12 else 0) for node in range(190)]
    ranks_df = page_rank(
        make_df_from_columns(spark, node=nodes),
        make_edges_df(spark, edges, "node", "target"),
    )
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        exact_ranks(nodes, edges), rel=1e-3
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_sender_trust_rank_matches_exact_solution(spark, request, data):
    dataset = Dataset(spark, request.getfixturevalue(data))
    pairs = set(
        collect_tuples(
            dataset.read("chat_messages").select("sender_id", "recipient_id")
        )
    )
    blocks = brute_force.active_keys(collect_tuples(dataset.read("block_log")))
    users = list({user for pair in pairs for user in pair} - {None})
    edges = [
        (a, b)
        for a, b in pairs
        if None not in (a, b) and a != b and not {f"{a}:{b}", f"{b}:{a}"} & blocks
    ]
    trust_ranks = dict(collect_tuples(sender_trust_rank(spark, dataset.root)))
    assert trust_ranks == pytest.approx(exact_ranks(users, edges), rel=1e-3)


def test_hub_connected_to_all_nodes_does_not_create_giant_community(spark):
    triangles = [
        pair
        for start in range(0, 900, 3)
        for pair in combinations(range(start, start + 3), 2)
    ]
    pairs = triangles + [(node, 1000) for node in range(900)]
    symmetric_edges = [(*edge, 1.0) for pair in pairs for edge in (pair, pair[::-1])]
    edges_df = make_edges_df(spark, symmetric_edges, "node", "neighbour", "weight")
    community_by_node = dict(collect_tuples(find_communities(edges_df, density=0.1)))
    assert max(Counter(community_by_node.values()).values()) <= 25
    assert (
        np.mean([community_by_node[a] == community_by_node[b] for a, b in triangles])
        >= 0.98
    )


def test_cliques_remain_separate_communities_when_bot_messages_all_members(
    spark, tmp_path
):
    # Synthetic traffic: ten cliques of eight users. Only the first clique uses a banned word.
    cliques = [[f"user{clique_id}.{n}" for n in range(8)] for clique_id in range(10)]
    traffic = [
        (*pair, "bad" if clique is cliques[0] else "hi")
        for clique in cliques
        for a, b in combinations(clique, 2)
        for pair in ((a, b), (b, a))
    ]
    traffic += [("bot", user, "hi") for clique in cliques for user in clique]
    traffic += [(a[0], b[1], "hi") for a, b in pairwise(cliques)] + [
        ("hermit", None, "hi")
    ]
    messages = [
        make_chat_message(message_no, *row) for message_no, row in enumerate(traffic)
    ]
    data_dir = write_dataset(
        tmp_path,
        chat_messages=messages,
        word_log=make_active_rules("bad"),
        block_log=make_active_rules("x:user0.1"),
    )

    rows_by_user = {
        row.user_id: row for row in chat_communities(spark, data_dir).collect()
    }
    users_by_community = defaultdict(list)
    for user in sorted(set(rows_by_user) - {"bot"}):
        users_by_community[rows_by_user[user].community_id].append(user)
    assert sorted(users_by_community.values()) == [["hermit"], *cliques]
    sizes = Counter(row.community_id for row in rows_by_user.values())
    assert all(
        row.community_size == sizes[row.community_id] for row in rows_by_user.values()
    )
    assert (
        rows_by_user["user0.5"].trouble_lift > 4
        and rows_by_user["user0.5"].community_blocks == 1
    )
    clean_row = rows_by_user["user1.5"]
    assert (
        clean_row.masked_share == clean_row.blocked_share == 0
        and clean_row.internal_share == 56 / 57
    )
    assert clean_row.trouble_lift == pytest.approx(
        20 / (20 + clean_row.community_messages)
    )


def test_find_communities_raises_when_max_sweeps_is_exceeded(spark):
    edges_df = make_edges_df(
        spark, [(1, 2, 1.0), (2, 1, 1.0)], "node", "neighbour", "weight"
    )
    with pytest.raises(ConvergenceError):
        find_communities(edges_df, density=0.1, max_sweeps=1)
