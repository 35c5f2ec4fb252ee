"""Extract the content and metadata feature views used by the quality classifiers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from chatwarden.llm.arrays import (
    binary_rows,
    byte_strings,
    flatten_binary,
    run_ids,
    sqrt_bucket_frequencies,
    sum_runs,
)
from chatwarden.llm.tasks import Columns, derive_columns
from chatwarden.llm.words import Words

_CHARACTER_BUCKETS = 160
_WORD_BUCKETS = 64
_FIELD_BUCKETS = 64
_REPETITION_MEASURES, _SIZE_MEASURES = 3, 4
# Number of features in each view, keyed by column name.
VIEWS = {
    "content": _CHARACTER_BUCKETS + _WORD_BUCKETS + _REPETITION_MEASURES,
    "metadata": _FIELD_BUCKETS + 2 * _SIZE_MEASURES,
}
_STORED_TYPE = "<f2"


def extract_views(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `(doc_id, content, metadata)`, with each row's views packed into a few hundred bytes.

    The content view holds character and word frequencies and repetition rates. The metadata view
    holds what a crawler can record without parsing the text: the `fields` columns, size, line
    count, mean line length and compression ratio.
    """

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        views = _content_features(chunk["text"]), _metadata_features(
            chunk["text"], chunk["fields"]
        )
        return [binary_rows(view.astype(_STORED_TYPE)) for view in views]

    buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(_FIELD_BUCKETS)) for name in fields
    ]
    df = documents.select(
        "doc_id", "text", F.array(*buckets).cast("array<int>").alias("fields")
    )
    return derive_columns(
        df, extract_features, "content binary, metadata binary", ["doc_id"]
    )


def view_matrix(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Unpack one view of the extracted rows into a `[row, feature]` matrix."""
    return (
        flatten_binary(rows[view], _STORED_TYPE)
        .reshape(-1, VIEWS[view])
        .astype(np.float64)
    )


def _content_features(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    code_points = words.characters[1:]
    counts = words.per_text
    hashes = words.hashes()
    # Each ASCII character gets its own bucket; other code points are bucketed in blocks of 128.
    char_buckets = np.where(
        code_points < 128, code_points, 128 + (code_points >> 7 & 31)
    )
    keys = run_ids(counts).astype(np.uint64) << 44 | hashes >> 20
    equals_previous = np.diff(keys, prepend=~keys[:1]) == 0
    is_duplicate = _flag_duplicates(keys)
    bigram_keys = keys ^ np.where(
        np.diff(keys >> 44, prepend=~keys[:1]), 0, np.roll(hashes, 1) >> 21
    )
    repetition_flags = (equals_previous, is_duplicate, _flag_duplicates(bigram_keys))
    return np.column_stack(
        [
            sqrt_bucket_frequencies(
                char_buckets, np.diff(words.text_offsets), _CHARACTER_BUCKETS
            ),
            sqrt_bucket_frequencies(
                (hashes % _WORD_BUCKETS).astype(np.intp), counts, _WORD_BUCKETS
            ),
            *(
                sum_runs(flags, counts) / np.maximum(counts, 1)
                for flags in repetition_flags
            ),
        ]
    )


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    """Flag all but one occurrence of each key, in sorted order.

    The high bits of a key hold its text index, so the flags stay grouped by text.
    """
    sorted_keys = np.sort(keys)
    return np.diff(sorted_keys, prepend=~sorted_keys[:1]) == 0


def _metadata_features(texts: pa.Array, fields: pa.ListArray) -> np.ndarray:
    compressor = ZstdCompressor(level=1)
    text_stats = [
        (len(text), text.count(b"\n"), len(compressor.compress(text)))
        for text in byte_strings(texts)
    ]
    size, lines, compressed = np.log1p(text_stats).T
    sizes = np.column_stack(
        [size / 8 - 1, lines / 8, (size - lines) / 8, compressed - size + 0.7]
    )
    buckets = fields.flatten().to_numpy()
    counts = fields.value_lengths().to_numpy()
    return np.column_stack(
        [sqrt_bucket_frequencies(buckets, counts, _FIELD_BUCKETS), sizes, sizes**2]
    )
