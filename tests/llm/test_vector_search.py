import math
from importlib.resources import files
from operator import mul

import duckdb
import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from chatwarden.llm import bit_slices
from chatwarden.llm.queries import nearest_vectors
from chatwarden.llm.vector_search import build_index, quantise, top_matches
from tests.llm import corpora
from tests.support.tables import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.integers(1, 9),
    st.sampled_from([1, 2, 300]),
)
@settings(deadline=None)
def test_bit_sliced_top_k_matches_stable_sort(seed, n_rows, n_dims, value_bound):
    rng = np.random.default_rng(seed)
    quantised = rng.integers(0, value_bound, (n_rows, n_dims))
    weights = rng.integers(-value_bound, value_bound + 1, (4, n_dims))
    eligible = rng.random((4, n_rows)) < 0.9
    sums = bit_slices.weighted_sums(bit_slices.to_slices(quantised.T), weights)
    selected = bit_slices.top_k_mask(sums, bit_slices.to_bitmaps(eligible), 5)
    for query, selected_mask, eligible_mask in zip(
        weights, selected, eligible, strict=True
    ):
        order = np.argsort(-(quantised @ query), kind="stable")
        assert set(np.flatnonzero(selected_mask)) == set(
            order[eligible_mask[order]][:5]
        )


def test_search_matches_brute_force_on_edge_case_vectors(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(n, (rng.integers(-2, 3, 6) / 7).tolist()) for n in range(120)]
    valid_rows += [
        (200, []),
        (201, [0.0] * 6),
        (202, [1.0] * 9),
        (203, [-4e6, 3e6]),
        valid_rows[5],
    ]
    invalid_rows = [(None, [9.0]), (300, None), (301, [9.0, None]), (302, [math.nan])]
    invalid_rows += [(303, [math.inf]), (304, [1e30])]
    vectors_df = quantise(corpora.make_df(spark, valid_rows + invalid_rows, SCHEMA))
    matches_df = top_matches(
        build_index(vectors_df, block_rows=7), vectors_df, k=4, block_rows=50
    )
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in dict(quantised).items():
        scored = [
            (-sum(map(mul, query, row)), n) for n, row in quantised if n != query_id
        ]
        expected += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scored)[:4], 1)
        ]
    assert_same_rows(matches_df, expected)


def test_large_magnitude_vectors_are_included_and_ranked_exactly(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0**40, 1.0]),
        (3, [2.0**40, 2.0]),
        (4, [2.0**40, 3.0]),
    ]
    vectors_df = quantise(
        corpora.make_df(spark, [*rows, (5, [-(2.0**61), 0.0])], SCHEMA), scale=1.0
    )
    matches_df = top_matches(
        build_index(vectors_df, block_rows=2), vectors_df.filter("vec_id <= 2"), k=4
    )
    expected_small = [
        (1, 1, 2, 2**40),
        (1, 2, 3, 2**40),
        (1, 3, 4, 2**40),
        (1, 4, 5, -(2**61)),
    ]
    expected_large = [
        (2, 1, 4, None),
        (2, 2, 3, None),
        (2, 3, 1, 2**40),
        (2, 4, 5, None),
    ]
    assert_same_rows(matches_df, expected_small + expected_large)


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = quantise(corpora.make_df(spark, [(1, [1.0]), (2, [-0.5])], SCHEMA))
    empty_df = quantise(corpora.make_df(spark, [], SCHEMA))
    assert_same_rows(
        top_matches(build_index(vectors_df), vectors_df, 5),
        [(1, 1, 2, -32768), (2, 1, 1, -32768)],
    )
    assert top_matches(build_index(empty_df), vectors_df, 5).isEmpty()
    assert top_matches(build_index(vectors_df), empty_df, 5).isEmpty()


def test_nearest_vectors_matches_reference_sql(spark, sample_data):
    sql = (files("chatwarden.llm") / "sql" / "nearest_vectors.sql").read_text()
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{sample_data}/embeddings.parquet")
        )
        assert_same_rows(
            nearest_vectors(spark, sample_data), connection.sql(sql).to_arrow_table()
        )
