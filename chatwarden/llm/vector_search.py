"""Exact top-k inner-product search on a bit-sliced index of quantised vectors.

The index and the queries are both split into blocks of bounded size, and the blocks are
cross-joined. Neither side is broadcast or collected, and each block pair emits only its local
top-k rows per query.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.llm import bit_slices
from chatwarden.llm.arrays import run_ids, positions_in_run
from chatwarden.llm.tasks import Batches, Columns, map_partitions
from chatwarden.operators.frames import evaluate_once, top_per_group
from chatwarden.sources.scratch import materialize, workspace

# Below this norm, the difference of two levels fits in 64 bits and a score in 38 digits.
_MAX_VECTOR_NORM = 2.0**62
_SCORE_TYPE = pa.decimal128(38, 0)
# Number of bitmap words per term in one numpy call, summed over all queries in the batch.
_WORDS_PER_BATCH = 2048


def quantise(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """Quantise `(vec_id, embedding)` to `(vec_id, levels)`, mapping each x to floor(scale * x).

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if
    the scaled vector's norm is 2 ** 62 or more, which could overflow 64-bit levels.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = evaluate_once(
        vectors.select("vec_id", scaled.alias("scaled")), "scaled"
    )
    # A null, infinite or NaN component also fails this comparison.
    is_valid = (
        F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
        < _MAX_VECTOR_NORM**2
    )
    return scaled_df.filter(F.isnotnull("vec_id") & is_valid).select(
        F.col("vec_id").cast("bigint"),
        F.transform("scaled", lambda x: F.floor(x)).alias("levels"),
    )


def build_index(quantised: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a bit-sliced index with one row per block of at most `block_rows` quantised vectors.

    Each block holds its sorted `vec_ids`, the minimum level per dimension (`lowest`), and the bit
    `slices` of each level's offset from that minimum. The index is an ordinary table that can be
    persisted and reused.
    """

    def build_index_blocks(batches: Batches) -> Iterator[Columns]:
        for block in _blocks(batches, block_rows):
            levels = _to_matrix(block["levels"])
            min_levels = levels.min(axis=0)
            slices = bit_slices.to_slices((levels - min_levels).T)
            yield [block["vec_id"].to_numpy()], [min_levels], [slices.tobytes()]

    schema = "vec_ids array<bigint>, lowest array<bigint>, slices binary"
    return map_partitions(
        quantised.select("vec_id", "levels"), build_index_blocks, schema
    )


def top_matches(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 512
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each quantised query's top `k` inner products.

    Ties are broken by ascending `vec_id`, and rows with the query's own id are excluded. A query
    with fewer than `k` candidates returns all of them, so the result is empty if either input is.
    The shorter of two vectors is zero-padded. Duplicate index rows are separate candidates; queries
    are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored. A score that overflows BIGINT is ranked by its exact value and returned as null.
    """

    def build_query_blocks(batches: Batches) -> Iterator[Columns]:
        for block in _blocks(batches, block_rows):
            yield [block["vec_id"].to_numpy()], [_to_matrix(block["levels"]).tobytes()]

    deduped = queries.groupBy("vec_id").agg(F.min("levels").alias("levels"))
    query_blocks = map_partitions(
        deduped, build_query_blocks, "query_ids array<bigint>, weights binary"
    )
    with workspace(index.sparkSession, "search") as store:
        pairs = _block_pairs(
            store(index.select("vec_ids", "lowest", "slices")), store(query_blocks)
        )
        schema = "query_id bigint, vec_id bigint, score decimal(38, 0)"
        candidates = map_partitions(pairs, partial(_search, k=k), schema)
        ranked = top_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        score = F.col("score").try_cast("bigint").alias("score")
        return materialize(
            ranked.select("query_id", "rank", "vec_id", score), "matches"
        )


def _block_pairs(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Cross-join index and query blocks on a grid with about one block pair per cell."""
    spark = index.sparkSession
    grid = {"grid_row": max(index.count(), 1), "grid_column": max(queries.count(), 1)}
    n_cells = grid["grid_row"] * grid["grid_column"]
    # Cells are small but CPU-heavy, so set the partition count explicitly instead of by data size.
    n_partitions = min(n_cells, 16 * spark.sparkContext.defaultParallelism)

    def replicate(
        blocks: DataFrame, ids_col: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64(ids_col), F.lit(grid[hash_axis])).cast("int")
        replica = F.explode(F.sequence(F.lit(0), F.lit(grid[replica_axis] - 1)))
        return blocks.select(
            "*", bucket.alias(hash_axis), replica.alias(replica_axis)
        ).repartition(n_partitions, *grid)

    return replicate(index, "vec_ids", "grid_row", "grid_column").join(
        replicate(queries, "query_ids", "grid_column", "grid_row"), list(grid)
    )


def _blocks(batches: Batches, block_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            yield batch.slice(start, block_rows).sort_by("vec_id")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), "<i8")
    matrix[run_ids(lengths), positions_in_run(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _search(batches: Batches, k: int) -> Iterator[Columns]:
    for batch in batches:
        for row in range(batch.num_rows):
            vec_ids, min_levels, query_ids = (
                batch[name][row].values.to_numpy()
                for name in ("vec_ids", "lowest", "query_ids")
            )
            dim = len(min_levels)
            n_words = -(-len(vec_ids) // 64)
            slices = np.frombuffer(batch["slices"][row].as_py(), "<u8").reshape(
                -1, dim, n_words
            )
            weights = np.frombuffer(batch["weights"][row].as_py(), "<i8")
            weights = np.pad(weights.reshape(len(query_ids), -1), [(0, 0), (0, dim)])[
                :, :dim
            ]
            chunk_size = max(_WORDS_PER_BATCH // n_words, 1)
            for start in range(0, len(query_ids), chunk_size):
                chunk = slice(start, start + chunk_size)
                eligible = bit_slices.to_bitmaps(query_ids[chunk, None] != vec_ids)
                sums = bit_slices.weighted_sums(slices, weights[chunk])
                query_idx, vec_idx = np.nonzero(
                    bit_slices.top_k_mask(sums, eligible, k)
                )
                scores = _inner_products(
                    weights[chunk][query_idx],
                    _decode_levels(slices, vec_idx) + min_levels,
                )
                yield query_ids[chunk][query_idx], vec_ids[vec_idx], scores


def _inner_products(left: np.ndarray, right: np.ndarray) -> pa.Array:
    """Compute exact row-wise inner products, using Python integers if int64 might overflow."""
    if np.abs(left.astype(float) * right).sum(axis=1).max(initial=0) < 2.0**62:
        return pa.array((left * right).sum(axis=1)).cast(_SCORE_TYPE)
    return pa.array((left.astype(object) * right).sum(axis=1).tolist(), _SCORE_TYPE)


def _decode_levels(slices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Decode the given rows from the bit slices into a `[row, dimension]` matrix."""
    bits = (slices[:, :, rows // 64] >> (rows % 64).astype(np.uint64) & 1).astype(
        np.int64
    )
    return (bits << np.arange(len(slices))[:, None, None]).sum(axis=0).T
