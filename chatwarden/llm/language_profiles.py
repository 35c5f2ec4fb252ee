"""Character-trigram language profiles for computing per-language text likelihoods."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.llm.arrays import sum_runs
from chatwarden.llm.tasks import Batches, Columns, iter_chunks, map_partitions
from chatwarden.llm.training import labelled_sample
from chatwarden.llm.words import Words

# The ISO 639 code for an undetermined language. Its profile is uniform over trigrams, so it scores
# highest when no other profile fits the text.
UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
# Interpolation weights for the language's own trigram distribution, the pooled distribution of all
# languages (for quotations) and the uniform distribution (for unseen trigrams).
_OWN, _POOLED, _UNSEEN = 0.9, 0.09, 0.01


@dataclass(frozen=True)
class LanguageProfiles:
    """Language codes (`UNDETERMINED` first) and their `[language, trigram]` log-probabilities."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the `[text, language]` log-likelihoods and the letter count of each text."""
        buckets, counts = _trigrams(texts)
        sums = [
            sum_runs(profile.take(buckets), counts)
            for profile in self.log_probabilities
        ]
        # Each letter appears in three trigrams, so divide to avoid triple-counting it.
        return np.stack(sums, axis=1) / 3, counts


def train_profiles(
    documents: DataFrame, rows_per_language: int = 2000
) -> LanguageProfiles:
    """Train profiles on `(doc_id, text, lang)`, using up to `rows_per_language` full texts each.

    Rows whose `lang` is not a code of two or three lower-case letters are skipped.
    """
    is_valid_code = F.col("lang").rlike(r"\A[a-z]{2,3}\z") & (
        F.col("lang") != UNDETERMINED
    )
    labels = documents.filter(is_valid_code).select(
        "doc_id", F.col("lang").alias("label")
    )
    texts = documents.select("doc_id", "text")
    sample = labelled_sample(texts, labels, "doc_id", rows_per_language)
    partial_counts = map_partitions(
        sample, _count_trigrams, "label string, bucket int, count bigint"
    )
    table = (
        partial_counts.groupBy("label", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, label_ids = np.unique(
        table["label"].to_numpy().astype(str), return_inverse=True
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts[label_ids, table["bucket"].to_numpy()] = table["count"].to_numpy()
    freqs = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (
        _OWN * freqs
        + _POOLED * freqs.sum(axis=0) / max(len(freqs), 1)
        + _UNSEEN / _BUCKETS
    )
    profiles = np.log(np.vstack([np.full(_BUCKETS, 1 / _BUCKETS), smoothed])).astype(
        np.float32
    )
    return LanguageProfiles((UNDETERMINED, *languages.tolist()), profiles)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter and the trigram count of each text."""
    words = Words(texts)
    letters = words.letters * (words.letters > ord("9"))
    hashed = letters[:-2] * np.uint32(0x85EBCA6B) + letters[1:-1] * np.uint32(
        0xC2B2AE35
    )
    hashed = (hashed ^ letters[2:]) * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    indices = np.flatnonzero(letters[1:-1] != 0)
    return hashed[indices].astype(np.intp), np.diff(
        np.searchsorted(indices, words.text_offsets - 1)
    )


def _count_trigrams(batches: Batches) -> Iterator[Columns]:
    totals: dict[str, np.ndarray] = {}
    for chunk in iter_chunks(batches):
        buckets, counts = _trigrams(chunk["text"])
        labels = chunk["label"].dictionary_encode()
        label_ids = np.repeat(labels.indices.to_numpy(), counts)
        for label_id, label in enumerate(labels.dictionary.to_pylist()):
            bucket_counts = np.bincount(
                buckets[label_ids == label_id], minlength=_BUCKETS
            )
            totals[label] = totals.get(label, 0) + bucket_counts
    for label, bucket_counts in totals.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.repeat(label, len(buckets)), buckets, bucket_counts[buckets]
