"""Toxicity classifier with counterfactual fairness regularisation for identity terms.

The model is a logistic regression on words and word prefixes, which cover inflected forms. Only
features associated with toxic texts are used, with non-negative weights, so polite words cannot
offset abuse. Training adds counterfactual logit pairing (Garg et al., 2019): identity terms in the
labelled sentences are swapped, and the squared logit difference is penalised.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatwarden.llm.arrays import (
    run_offsets,
    run_ids,
    positions_in_run,
    positions_in,
    strings,
)
from chatwarden.llm.identity_terms import IDENTITY_GROUPS, counterfactual_pairs
from chatwarden.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    derive_columns,
    map_partitions,
)
from chatwarden.llm.training import labelled_sample, minimise, sigmoid
from chatwarden.llm.words import Words
from chatwarden.sources.scratch import temporary_table

_PREFIX_LENGTHS = (3, 4, 5, 6)
# A feature must pass a likelihood-ratio test at p < 0.005 and reach the minimum lift (its
# frequency in toxic texts relative to non-toxic texts).
_LEAST_EVIDENCE, _LEAST_LIFT = 7.9, 4.0
# Prior variance of a weight per unit of the feature's test statistic.
_VARIANCE_PER_EVIDENCE = 0.1
# Critical value at p = 0.0001. A weight's prior mean is negative below it and approaches 1 above.
_SIGNIFICANCE_THRESHOLD = 15.1


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted logistic regression: selected feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class _Entries(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def among(self, features: np.ndarray) -> "_Entries":
        """Filter to the columns in `features` and reindex them by their position in it."""
        indices = positions_in(self.columns, features)
        return _Entries(
            *(array[indices >= 0] for array in (self.rows, indices, self.values))
        )

    def times(self, vector: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], n_rows)

    def transposed(self) -> "_Entries":
        return _Entries(self.columns, self.rows, self.values)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    max_features: int = 16_384,
    fairness: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
) -> ToxicityModel:
    """Fit the model to `(doc_id, text)` and `(doc_id, label)`, where 1 is toxic and 0 is not.

    Samples at most `rows_per_class` full texts per label and selects the top `max_features`
    features; together these bound the data collected to the driver. `fairness` weights the
    counterfactual penalty against the classification loss; 0 disables it. Null and other
    labels are ignored. With no labelled rows, every text scores 0.5.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1))
    sample = labelled_sample(
        documents.select("doc_id", "text"), valid_labels, "doc_id", rows_per_class
    )
    # Near-duplicates usually share their minimum shingle hash. Weight each group as one text.
    group_size = F.count("*").over(Window.partitionBy("label", _min_shingle_hash()))
    sample = sample.select("doc_id", "text", "label", (1 / group_size).alias("weight"))
    with temporary_table(
        sample.withColumn("row", F.xxhash64("doc_id", "label")), "toxic"
    ) as train_df:
        rows = train_df.select("row", "label", "weight").toArrow().sort_by("row")
        row_ids, is_toxic, sample_weights = (
            column.to_numpy() for column in rows.columns
        )
        class_totals = np.bincount(is_toxic, sample_weights, 2)
        features, g_statistics = _select_features(train_df, class_totals, max_features)
        matrix = _collect_sparse_entries(
            train_df, partial(_feature_entries, features=features)
        )
        penalty_fn = partial(
            _fairness_penalty_entries, features=features, groups=identity_groups
        )
        penalty = _collect_sparse_entries(train_df, penalty_fn)
    matrix = matrix._replace(rows=np.searchsorted(row_ids, matrix.rows))
    penalty = penalty._replace(values=fairness * penalty.values)
    *weights, bias = _fit(matrix, is_toxic, sample_weights, g_statistics, penalty)
    is_positive = np.greater(weights, 0)
    return ToxicityModel(features[is_positive], np.array(weights)[is_positive], bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] = ("doc_id",),
    passage_words: int = 512,
) -> DataFrame:
    """Return the `keep` columns and a toxicity `score` from 0 to 1 for each row's `text`.

    Each text is split into equal passages of at most `passage_words` words and takes the maximum
    score, so long texts do not dilute abuse. Null or empty texts score like texts with no model
    features. Rows are scored independently, including duplicates and rows with a null id; other
    columns are ignored.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        n_passages = np.maximum(-(-words.per_text // passage_words), 1)
        offsets = run_offsets(n_passages)
        text_idx = run_ids(words.per_text)
        passage_idx = (
            positions_in_run(words.per_text)
            * n_passages[text_idx]
            // words.per_text[text_idx]
        )
        matrix = _passage_features(words, offsets[text_idx] + passage_idx).among(
            model.features
        )
        logits = model.bias + matrix.times(model.weights, offsets[-1])
        return [sigmoid(np.maximum.reduceat(logits, offsets[:-1]))]

    input_df = documents.select(*dict.fromkeys([*keep, "text"]))
    return derive_columns(input_df, score_chunk, "score double", keep)


def _min_shingle_hash() -> Column:
    words = F.split(F.coalesce("text", F.lit("")), " ")
    shifted = [F.slice(words, start, 2**30) for start in (1, 2, 3)]
    return F.array_min(
        F.transform(F.arrays_zip(*shifted), lambda shingle: F.xxhash64(shingle))
    )


def _passage_features(words: Words, passage_ids: np.ndarray) -> _Entries:
    """Build the passage-by-feature matrix; `passage_ids` maps each word to its passage.

    Each word contributes the square root of its term frequency to its word and prefix features,
    scaled so that one word in 200 gives about 1 and one in a very short text at most 2.
    """
    hashes = words.hashes()
    _, unique_idx, counts = np.unique(
        hashes + passage_ids.astype(np.uint64), return_index=True, return_counts=True
    )
    rows = passage_ids[unique_idx]
    values = np.sqrt(counts * 256 / (np.bincount(passage_ids)[rows] + 64))
    parts = [(rows, hashes[unique_idx], values)]
    lengths = words.lengths[unique_idx]
    for length in _PREFIX_LENGTHS:
        mask = lengths >= length
        parts.append(
            (rows[mask], words.prefix_hashes(length, unique_idx[mask]), values[mask])
        )
    rows, columns, values = map(np.concatenate, zip(*parts, strict=True))
    return _Entries(rows, columns.view(np.int64), values)


def _text_features(texts: pa.Array) -> _Entries:
    words = Words(texts)
    return _passage_features(words, run_ids(words.per_text))


def _select_features(
    train_df: DataFrame, class_totals: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity and their likelihood-ratio statistics."""

    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, chunk_bytes=2**20):
            rows, columns, _ = _text_features(chunk["text"])
            features, feature_idx = np.unique(columns, return_inverse=True)
            feature_idx, rows = np.divmod(
                np.unique(feature_idx * len(chunk) + rows), len(chunk)
            )
            bins = 2 * feature_idx + chunk["label"].to_numpy()[rows]
            doc_freqs = np.bincount(
                bins, chunk["weight"].to_numpy()[rows], 2 * len(features)
            )
            yield features, doc_freqs[0::2], doc_freqs[1::2]

    def sum_xlogx(*counts: Column) -> Column:
        return sum(F.when(n > 1e-9, n * F.log(n)).otherwise(0.0) for n in counts)

    clean = F.round(F.sum("clean"), 9)
    toxic = F.round(F.sum("toxic"), 9)
    n_clean, n_toxic = (F.lit(float(total)) for total in class_totals)
    g_statistic = 2 * (
        sum_xlogx(clean, toxic, n_clean - clean, n_toxic - toxic, n_clean + n_toxic)
        - sum_xlogx(n_clean, n_toxic, clean + toxic, n_clean + n_toxic - clean - toxic)
    )
    meets_min_lift = (toxic > 1) & (toxic * n_clean >= _LEAST_LIFT * clean * n_toxic)
    top_features = (
        map_partitions(
            train_df,
            count_doc_frequencies,
            "feature bigint, clean double, toxic double",
        )
        .groupBy("feature")
        .agg(F.when(meets_min_lift, g_statistic).alias("evidence"))
        .filter(F.col("evidence") >= _LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _collect_sparse_entries(
    df: DataFrame, partition_fn: Callable[[Batches], Iterator[Columns]]
) -> _Entries:
    entries_df = map_partitions(
        df, partition_fn, "row bigint, column bigint, value double"
    )
    summed = entries_df.groupBy("row", "column").sum("value").toArrow()
    ordered = summed.sort_by([("row", "ascending"), ("column", "ascending")])
    return _Entries(*(column.to_numpy() for column in ordered.columns))


def _feature_entries(batches: Batches, features: np.ndarray) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        matrix = _text_features(chunk["text"]).among(features)
        yield chunk["row"].to_numpy()[matrix.rows], matrix.columns, matrix.values


def _fairness_penalty_entries(
    batches: Batches, features: np.ndarray, groups: Sequence[Sequence[str]]
) -> Iterator[Columns]:
    """Yield entries of M, where w'Mw sums the squared logit differences of counterfactual pairs."""
    texts = (text for chunk in iter_chunks(batches) for text in strings(chunk["text"]))
    pairs = (pair for text in texts for pair in counterfactual_pairs(text, groups))
    while batch := list(islice(pairs, 256)):
        matrix = _text_features(
            pa.array([text for pair in batch for text in pair])
        ).among(features)
        feature_ids, column_idx = np.unique(matrix.columns, return_inverse=True)
        dense = np.zeros((2 * len(batch), len(feature_ids)))
        np.add.at(dense, (matrix.rows, column_idx), matrix.values)
        deltas = np.round(dense[0::2] - dense[1::2], 9)
        changed = np.flatnonzero(deltas.any(axis=0))
        gram = deltas[:, changed].T @ deltas[:, changed]
        rows, columns = np.nonzero(gram)
        yield feature_ids[changed[rows]], feature_ids[changed[columns]], gram[
            rows, columns
        ]


def _fit(
    matrix: _Entries,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    g_statistics: np.ndarray,
    penalty: _Entries,
) -> np.ndarray:
    """Fit the weights and bias (last element) with a Gaussian prior based on the G-statistics.

    Insults tend to co-occur, so a few of them explain all labels. A zero-mean prior would shrink
    the other weights to zero, and texts containing only those insults would go undetected.
    """
    variance = np.append(_VARIANCE_PER_EVIDENCE * g_statistics, 100.0)
    mean = np.append(1 - _SIGNIFICANCE_THRESHOLD / g_statistics, 0.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = params[-1] + matrix.times(weights, len(is_toxic))
        errors = sample_weights * (sigmoid(logits) - is_toxic)
        penalty_vec = penalty.times(weights, len(weights))
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + weights @ penalty_vec
        )
        gradient = matrix.transposed().times(errors, len(weights)) + 2 * penalty_vec
        return (
            loss + (params / 2 - mean) @ (params / variance),
            np.append(gradient, errors.sum()) + (params - mean) / variance,
        )

    return minimise(
        objective, len(mean), non_negative=np.arange(len(mean)) < len(g_statistics)
    )
