"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy keys.

Texts are read once and never shuffled. Fingerprints are deduplicated before matching, so exact
copies add no comparisons. Near-duplicates are linked by a spanning forest rather than by emitting
every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from chatwarden.llm import golay
from chatwarden.llm.arrays import byte_strings
from chatwarden.llm.tasks import Batches, Columns, derive_columns, map_partitions
from chatwarden.operators.frames import lookup_join
from chatwarden.operators.graphs import connected_components
from chatwarden.sources.scratch import Store, materialize, workspace

_HASH_SEED = 42
_PROBES_PER_SLICE = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in more
    than half of the XXH64 shingle hashes, counting duplicates. Text with too few words forms a
    single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    is_set = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(is_set).tobytes(), signed=True)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `(doc_id, fingerprint)` for each `(doc_id, text)` row, treating null text as empty."""

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        return [
            [fingerprint(text, shingle_words) for text in byte_strings(chunk["text"])]
        ]

    texts = documents.select("doc_id", "text")
    return derive_columns(texts, hash_chunk, "fingerprint bigint", ["doc_id"])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each document in `(doc_id, text)`.

    Fingerprints are linked if their Hamming distance is at most `max_distance` (up to five). Recall
    is exact, and `component_id` is the smallest id in the connected component. `slice_rows`
    controls how skewed keys are split across tasks and does not affect the result.

    Null and empty texts have fingerprint zero and are matched normally; long texts are not
    truncated. Rows with the same id are deduplicated to their smallest fingerprint. Rows with a
    null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    golay.layouts(max_distance)
    hashed = compute_fingerprints(documents, shingle_words).filter(
        F.isnotnull("doc_id")
    )
    with workspace(documents.sparkSession, "simhash") as store:
        fingerprints = store(
            hashed.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
        )
        nodes = store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        components = connected_components(
            spanning_links(nodes, max_distance, slice_rows, store)
        )
        component_lookup = nodes.join(components, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        )
        groups = lookup_join(fingerprints, component_lookup, ["fingerprint"], "inner")
        return materialize(
            groups.select("doc_id", "fingerprint", "component_id"), "duplicates"
        )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `documents`, keeping one row with the smallest id in each of `groups`."""
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return documents.join(canonical_ids, "doc_id", "semi").dropDuplicates(["doc_id"])


def spanning_links(
    nodes: DataFrame, max_distance: int, slice_rows: int, store: Store
) -> DataFrame:
    """Return edges that preserve the connected components of the `(fingerprint, node)` rows.

    Fingerprints that share a key are compared within one *tile*. A key with more than about
    `slice_rows` rows is salted into slices, and each pair of slices gets its own tile. This spreads
    skewed keys across tasks without skipping any candidate pair.
    """
    keyed = _with_fuzzy_keys(nodes, max_distance)
    n_slices = F.coalesce("n_slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    tile = F.xxhash64("key", F.least(slice_id, "other"), F.greatest(slice_id, "other"))
    tiles = (
        lookup_join(
            keyed,
            store(_estimate_skewed_keys(nodes, max_distance, slice_rows)),
            ["key"],
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .filter((F.col("other") != slice_id) | (n_slices == 1))
        .select(tile.alias("tile"), "fingerprint", "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    verify = partial(_verify_links, max_distance=max_distance)
    return map_partitions(tiles, verify, "node bigint, root bigint")


def _with_fuzzy_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    def explode_keys(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            positions, keys = golay.fuzzy_keys(fingerprints, max_distance)
            yield keys, fingerprints[positions], batch["node"].take(positions)

    # Each row fans out to many keys, so use more partitions than the input size suggests.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = nodes.select("fingerprint", "node").repartition(n_partitions, "node")
    return map_partitions(
        partitioned, explode_keys, "key bigint, fingerprint bigint, node bigint"
    )


def _estimate_skewed_keys(
    nodes: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return `(key, n_slices)` for keys that need more than one slice.

    Counts are estimated from a sample, as in range partitioning. The estimate only affects load
    balancing: all rows of a key are compared regardless.
    """
    sample_modulus = max(slice_rows // _PROBES_PER_SLICE, 1)
    sample = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(sample_modulus)) == 0)
    n_slices = F.ceil(F.count("*") * sample_modulus / slice_rows).alias("n_slices")
    return (
        _with_fuzzy_keys(sample, max_distance)
        .groupBy("key")
        .agg(n_slices)
        .filter("n_slices > 1")
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by tile so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_start = np.searchsorted(tiles, tiles[-1])
        pending = [rows.slice(last_start)]
        yield rows.slice(0, last_start)
    yield from pending


def _verify_links(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in _rebatch_by_tile(batches):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        active = np.arange(len(batch))
        remaining_in_tile = np.searchsorted(tiles, tiles, "right") - active - 1
        for offset in range(1, remaining_in_tile.max(initial=0) + 1):
            active = active[remaining_in_tile[active] >= offset]
            matches = active[
                hamming_distances(fingerprints[active], fingerprints[active + offset])
                <= max_distance
            ]
            _union_sets(roots, node_indices[matches], node_indices[matches + offset])
        is_linked = roots != np.arange(len(nodes))
        yield nodes[is_linked], nodes[roots[is_linked]]


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, pointing every entry at its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
