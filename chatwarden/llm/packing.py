"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected to a few dimensions and mapped to a position on
a Hilbert curve. Documents are concatenated in that order and split at every multiple of the
sequence length, so only the last sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.llm.arrays import (
    binary_runs,
    flatten_binary,
    run_ids,
    positions_in_run,
    sqrt_bucket_frequencies,
)
from chatwarden.llm.hilbert import hilbert_keys
from chatwarden.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    derive_columns,
    map_partitions,
)
from chatwarden.llm.tokenization import Vocabulary
from chatwarden.llm.training import sigmoid
from chatwarden.operators.scans import add_exclusive_prefix_sum
from chatwarden.sources.scratch import materialize

_HASH_BITS = 10
_KEY_BITS = 60
_CHUNK_BYTES = 1024**2
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize `(doc_id, text)` and split it into pieces that fill sequences in Hilbert order.

    Each piece holds `length` token `ids` as little-endian 32-bit integers. It begins at `start`
    within its document of `doc_tokens` tokens, and at `offset` within sequence `sequence_id`.

    Null or empty text yields only the end token, and long text spans multiple sequences. Ties on
    the Hilbert key are broken by id. Duplicate rows are packed separately, rows with a null id are
    dropped, other columns are ignored, and empty input produces empty output.
    """
    stored_type = "<u2" if vocabulary.id_bits() <= 16 else "<u4"

    def encode(chunk: pa.RecordBatch) -> Columns:
        token_ids, lengths = vocabulary.encode(chunk["text"])
        keys = document_hilbert_keys(token_ids, lengths, dimensions)
        return keys, lengths, binary_runs(token_ids.astype(stored_type), lengths)

    valid_docs = documents.select("doc_id", "text").filter(F.isnotnull("doc_id"))
    added_schema = "curve_key bigint, doc_tokens bigint, ids binary"
    encoded = derive_columns(
        valid_docs, encode, added_schema, ["doc_id"], chunk_bytes=_CHUNK_BYTES
    )
    store = partial(materialize, label="packing")
    encoded = store(encoded.withColumn("row_no", F.monotonically_increasing_id()))
    # Sort only keys and lengths. Token ids are shuffled once, in the join with their positions.
    sort_keys = ["curve_key", "doc_id", "row_no"]
    positions = add_exclusive_prefix_sum(
        encoded.drop("ids"), sort_keys, F.col("doc_tokens"), "position", store
    )
    joined = encoded.join(positions.select("row_no", "position"), "row_no")
    split = partial(
        _split_into_pieces, sequence_length=sequence_length, stored_type=stored_type
    )
    return map_partitions(
        joined.select("doc_id", "position", "doc_tokens", "ids"), split, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, sequence_length: int = 1024) -> DataFrame:
    """Aggregate pieces into one row per sequence with `ids`, `doc_ids`, `offsets` and `n_tokens`.

    Token ids are zero-padded to `sequence_length` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    return grouped.select(
        "sequence_id",
        F.rpad(token_ids, (4 * padded_length).cast("int"), F.lit(b"\0")).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
    )


def document_hilbert_keys(
    token_ids: np.ndarray, lengths: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from flattened token ids and document lengths."""
    buckets = token_ids * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)
    vectors = sqrt_bucket_frequencies(buckets, lengths, 2**_HASH_BITS)
    projection = np.random.RandomState(0).standard_normal((2**_HASH_BITS, dimensions))
    # A projected unit vector is standard normal; the approximate CDF makes it uniform on [0, 1].
    coordinates = sigmoid(1.7 * (vectors @ projection))
    bits = min(_KEY_BITS // dimensions, 16)
    return hilbert_keys(np.minimum(coordinates * 2**bits, 2**bits - 1), bits)


def _split_into_pieces(
    batches: Batches, sequence_length: int, stored_type: str
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "ids", _CHUNK_BYTES):
        positions = chunk["position"].to_numpy()
        doc_lengths = chunk["doc_tokens"].to_numpy()
        first_sequence = positions // sequence_length
        piece_counts = (
            (positions + doc_lengths - 1) // sequence_length - first_sequence + 1
        )
        doc_index = run_ids(piece_counts)
        sequence_id = first_sequence[doc_index] + positions_in_run(piece_counts)
        begin = np.maximum(sequence_id * sequence_length, positions[doc_index])
        end = np.minimum(
            (sequence_id + 1) * sequence_length, (positions + doc_lengths)[doc_index]
        )
        length = end - begin
        yield (
            chunk["doc_id"].take(doc_index),
            begin - positions[doc_index],
            length,
            binary_runs(
                flatten_binary(chunk["ids"], stored_type).astype("<u4"), length
            ),
            doc_lengths[doc_index],
            sequence_id,
            begin - sequence_id * sequence_length,
        )
