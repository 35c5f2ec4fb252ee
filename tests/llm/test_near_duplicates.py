import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from chatwarden.llm import golay
from chatwarden.llm.near_duplicates import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    spanning_links,
)
from chatwarden.sources.scratch import workspace
from tests.llm import corpora


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_edges(fingerprints):
    pairs = combinations(fingerprints.items(), 2)
    return [(a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= 3]


@given(st.text("aAbÉ \t\n\x0b\x0c\r\x1c\x85\xa0"))
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_nearby_codewords_cover_single_bit_flips():
    words = np.random.default_rng(0).integers(0, 2**23, 2000)
    nearby = golay.nearby_codewords(words)
    assert {len(set(row)) for row in nearby.tolist()} == {1, 6}
    for bit in range(23):
        assert (
            (golay.nearby_codewords(words ^ 1 << bit)[:, :1] == nearby)
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    sampled_bits = rng.integers(0, 64, (5000, distance)).tolist()
    bit_flips = combinations(range(64), distance) if distance <= 3 else sampled_bits
    error_masks = np.array(
        [sum({1 << bit for bit in bits}) for bits in bit_flips], np.uint64
    )
    fingerprints = rng.integers(0, 2**64, len(error_masks), np.uint64)
    left, right = (
        golay.fuzzy_keys(fp.view(np.int64), distance)
        for fp in (fingerprints, fingerprints ^ error_masks)
    )
    is_shared = np.isin(left[1] + (left[0] << 40), right[1] + (right[0] << 40))
    assert len(np.unique(left[0][is_shared])) == len(error_masks)


def test_hot_key_split_preserves_components_without_emitting_all_pairs(spark):
    rng = np.random.default_rng(2)
    bit_flips = (rng.choice(24, rng.integers(1, 9), replace=False) for _ in range(400))
    fingerprints = dict(
        enumerate({-(2**62) ^ sum(1 << int(bit) for bit in bits) for bits in bit_flips})
    )
    fingerprints_df = corpora.make_df(
        spark, list(fingerprints.items()), "node bigint, fingerprint bigint"
    )
    with workspace(spark, "test") as store:
        edges = spanning_links(fingerprints_df, 3, slice_rows=40, store=store).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints)
    )
    assert len(edges) < len(brute_force_edges(fingerprints)) / 3


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (n, f"{corpora.generate_text(n % 5, 500)} {corpora.generate_text(n, n % 17)}")
        for n in range(60)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, " \n"),
        (103, "One"),
        (104, "one"),
        (104, "one"),
    ]
    rows += [
        (105, corpora.generate_text(9, 30_000)),
        (106, f"{corpora.generate_text(9, 30_000)} end"),
    ]
    documents = corpora.texts(spark, [*rows, (None, "one")])
    groups = near_duplicate_groups(documents)
    fingerprints = {doc_id: reference_simhash(text or "") for doc_id, text in rows}
    expected = reference_components(fingerprints, brute_force_edges(fingerprints))
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    ]
    assert sorted(actual) == [
        (doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in fingerprints
    ]
    deduplicated = drop_near_duplicates(documents, groups).select("doc_id").collect()
    assert sorted(doc_id for (doc_id,) in deduplicated) == sorted(
        set(expected.values())
    )
    assert len(deduplicated) < len(set(fingerprints.values()))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpora.texts(spark, [])).isEmpty()
