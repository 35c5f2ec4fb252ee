"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) with a corpus-trained model.

Words are counted over the whole corpus. Each frequent word gets its own token. Rare words map to a
suffix token, whose probability is split among the rare words with that suffix in proportion to
their counts. The word counts grow with the corpus, so they stay in a table that is joined during
scoring. The network is trained on all documents: each task trains on its own partition, and the
parameters are averaged across tasks after every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.llm.arrays import run_offsets, positions_in_run, positions_in, sum_runs
from chatwarden.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    derive_columns,
    map_partitions,
)
from chatwarden.llm.window_network import (
    N_PARAMETERS,
    N_TOKENS,
    Trainer,
    WindowNetwork,
    get_contexts,
)
from chatwarden.llm.words import Words
from chatwarden.sources.scratch import materialize, temporary_table

_ENDINGS, _ENDING_LENGTH = 512, 2
_FIRST_SUFFIX_TOKEN = N_TOKENS - _ENDINGS
# Number of text chunks buffered together when counting words or shuffling examples.
_CHUNKS_PER_POOL = 64
# Smoothing pseudo-count that each suffix reserves for an unseen word; below any observed count.
_UNSEEN_COUNT = 0.5


@dataclass(frozen=True)
class Lexicon:
    """The keys of the `frequent` words, and the count of each token."""

    frequent: np.ndarray
    token_counts: np.ndarray

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        """Map word keys to token ids."""
        ranks = positions_in(keys, self.frequent)
        return np.where(
            ranks >= 0, ranks, _FIRST_SUFFIX_TOKEN + (keys & _ENDINGS - 1)
        ).astype(np.int16)


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: lexicon, network parameters and `(key, count)` word counts."""

    lexicon: Lexicon
    parameters: np.ndarray
    word_counts: DataFrame


def train_masked_model(
    documents: DataFrame, epochs: int = 2, seed: int = 0
) -> MaskedModel:
    """Train on the `text` of all rows, masking each word in exactly one of the `epochs`.

    Training is deterministic for a given seed and partitioning. A corpus with no words gives a
    uniform distribution over tokens.
    """
    texts = documents.select("text")
    word_counts = materialize(_count_words(texts), "word-counts")
    lexicon = _build_lexicon(word_counts)
    parameters = WindowNetwork.untrained(lexicon.token_counts, seed).parameters
    for epoch in range(epochs):
        train = partial(_train_partition, lexicon, parameters, epoch, epochs, seed)
        task_params = map_partitions(
            texts, train, "place int, value float, n_examples bigint"
        )
        weighted_mean = F.sum(
            F.col("value") * F.col("n_examples").cast("double")
        ) / F.sum("n_examples")
        mean_params = (
            task_params.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
        )
        parameters = parameters.copy()
        parameters[mean_params["place"].to_numpy()] = mean_params["value"].to_numpy()
    return MaskedModel(lexicon, parameters, word_counts)


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `(doc_id, n_words, log_likelihood, perplexity)` for each `(doc_id, text)` row.

    `log_likelihood` sums ln P(word | two words on either side) over the whole text, and
    `perplexity` is exp(-log_likelihood / n_words). Lower perplexity is more typical of the corpus.

    A null or empty text has no words, a log-likelihood of 0 and a null perplexity. Rows are scored
    independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    token_scores = _score_tokens(documents, model.lexicon, model.parameters)
    with_row_ids = token_scores.withColumn("row_no", F.monotonically_increasing_id())
    with temporary_table(with_row_ids, "token-scores") as staged_scores:
        log_counts = (
            staged_scores.select("row_no", F.explode("rare_keys").alias("key"))
            .join(model.word_counts.hint("shuffle_hash"), "key", "left")
            .groupBy("row_no")
            .agg(
                F.sum(F.log(F.coalesce("count", F.lit(_UNSEEN_COUNT)))).alias(
                    "log_counts"
                )
            )
        )
        log_likelihood = F.col("log_likelihood") + F.coalesce("log_counts", F.lit(0.0))
        scores = (
            staged_scores.join(log_counts, "row_no", "left")
            .select("doc_id", "n_words", log_likelihood.alias("log_likelihood"))
            .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_words")))
        )
        return materialize(scores, "likelihoods")


def _score_tokens(
    documents: DataFrame, lexicon: Lexicon, parameters: np.ndarray
) -> DataFrame:
    """Return each text's rare-word keys and log-likelihood, assuming a count of 1 per rare word."""
    log_normalizers = np.log(lexicon.token_counts + _UNSEEN_COUNT)
    log_normalizers[:_FIRST_SUFFIX_TOKEN] = 0

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        keys = _word_keys(words)
        tokens = lexicon.tokens(keys)
        contexts = get_contexts(tokens, words.per_text, slice(None))
        log_probs = WindowNetwork(parameters).log_probabilities(contexts, tokens)
        rare_indices = np.flatnonzero(tokens >= _FIRST_SUFFIX_TOKEN)
        offsets = np.searchsorted(rare_indices, run_offsets(words.per_text))
        rare_keys = pa.ListArray.from_arrays(offsets, keys[rare_indices])
        return (
            words.per_text,
            sum_runs(log_probs - log_normalizers[tokens], words.per_text),
            rare_keys,
        )

    derived_schema = "n_words bigint, log_likelihood double, rare_keys array<bigint>"
    return derive_columns(
        documents.select("doc_id", "text"), score_chunk, derived_schema, ["doc_id"]
    )


def _word_keys(words: Words) -> np.ndarray:
    """Hash each word to a key whose low bits hold its suffix bucket."""
    suffix_buckets = words.ending_hashes(_ENDING_LENGTH) & (_ENDINGS - 1)
    return (words.hashes() * np.uint64(_ENDINGS) + suffix_buckets).view(np.int64)


def _pool_chunks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    while pool := list(islice(arrays, _CHUNKS_PER_POOL)):
        yield np.concatenate(pool)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        for keys in _pool_chunks(
            _word_keys(Words(chunk["text"])) for chunk in iter_chunks(batches)
        ):
            yield np.unique(keys, return_counts=True)

    partial_counts = map_partitions(texts, count_partition, "key bigint, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_lexicon(word_counts: DataFrame) -> Lexicon:
    top_words = (
        word_counts.orderBy(F.desc("count"), "key").limit(_FIRST_SUFFIX_TOKEN).toArrow()
    )
    suffix_bucket = F.col("key").bitwiseAND(_ENDINGS - 1)
    frequent_keys = top_words["key"].to_numpy()
    counts = top_words["count"].to_numpy()
    token_counts = np.zeros(N_TOKENS)
    token_counts[: len(counts)] = counts
    for bucket, total in (
        word_counts.groupBy(suffix_bucket).agg(F.sum("count")).collect()
    ):
        in_bucket = frequent_keys & _ENDINGS - 1 == bucket
        token_counts[_FIRST_SUFFIX_TOKEN + bucket] = total - counts[in_bucket].sum()
    return Lexicon(frequent_keys, token_counts)


def _train_partition(
    lexicon: Lexicon,
    parameters: np.ndarray,
    epoch: int,
    epochs: int,
    seed: int,
    batches: Batches,
) -> Iterator[Columns]:
    rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
    trainer = Trainer(parameters)

    def build_examples(chunk: pa.RecordBatch) -> np.ndarray:
        words = Words(chunk["text"])
        tokens = lexicon.tokens(_word_keys(words))
        # Assign words to epochs round-robin. The starting epoch depends only on the text, because
        # row order may change between passes.
        epoch_offsets = sum_runs(tokens, words.per_text).astype(np.int64)
        positions = np.repeat(epoch_offsets, words.per_text) + positions_in_run(
            words.per_text
        )
        masked = np.flatnonzero(positions % epochs == epoch)
        return np.column_stack(
            [get_contexts(tokens, words.per_text, masked), tokens[masked]]
        )

    for examples in _pool_chunks(map(build_examples, iter_chunks(batches))):
        shuffled = examples.take(rng.permutation(len(examples)), axis=0)
        trainer.learn(shuffled[:, :-1], shuffled[:, -1])
    if trainer.n_examples:
        weights = np.full(N_PARAMETERS, trainer.n_examples)
        yield np.arange(N_PARAMETERS), trainer.network.parameters, weights
