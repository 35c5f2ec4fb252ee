import math
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from chatwarden.llm import pseudo_likelihood
from chatwarden.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from chatwarden.llm.tasks import map_partitions
from chatwarden.llm.window_network import (
    N_PARAMETERS,
    N_TOKENS,
    WindowNetwork,
    get_contexts,
)
from tests.llm import corpora


def generate_phrases(seed, count):
    """Generate synthetic text by sampling from 30 fixed three-word phrases."""
    phrase_ids = Random(seed).choices(range(30), k=count)
    return " ".join(f"first{n} second{n} third{n}" for n in phrase_ids)


@pytest.fixture(scope="module")
def network():
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, N_PARAMETERS))


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        corpora.texts(spark, [(n, generate_phrases(n, 300)) for n in range(400)])
    )


def test_probabilities_sum_to_one(network):
    contexts = np.tile([5, 6, 7, 8], (N_TOKENS, 1))
    targets = np.arange(N_TOKENS)[::-1]
    assert np.exp(network.log_probabilities(contexts, targets)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_gradient_matches_finite_difference(network):
    rng = np.random.default_rng(1)
    examples = rng.integers(0, 50, (200, 4)), rng.integers(0, N_TOKENS, 200)
    gradient = network.gradient(*examples)
    step = 1e-2 * gradient / np.linalg.norm(gradient)
    log_probs_plus = WindowNetwork(network.parameters + step).log_probabilities(
        *examples
    )
    log_probs_minus = WindowNetwork(network.parameters - step).log_probabilities(
        *examples
    )
    assert (log_probs_minus - log_probs_plus).sum() == pytest.approx(
        2 * gradient @ step, rel=0.02
    )


def test_contexts_are_padded_at_document_boundaries():
    contexts = get_contexts(np.array([1, 2, 3, 4]), np.array([3, 0, 1]), slice(None))
    pad = N_TOKENS
    expected = [[pad, pad, 2, 3], [pad, 1, 3, pad], [1, 2, pad, pad], [pad] * 4]
    assert contexts.tolist() == expected


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    words = generate_phrases(999, 200).split()
    rows = [(0, " ".join(words)), (1, " ".join(Random(0).sample(words, len(words))))]
    original, shuffled = sorted(
        score_pseudo_likelihood(corpora.texts(spark, rows), model).collect()
    )
    # With left context only, a third of the words would be a 1-in-30 guess.
    assert original.perplexity < 0.6 * 30 ** (1 / 3)
    assert shuffled.perplexity > 90


def test_rare_word_likelihood_is_proportional_to_count(spark):
    # Synthetic corpus: enough frequent words to overflow the vocabulary, plus rare words that
    # share a suffix.
    frequent_text = " ".join(f"word{n}x" for n in range(N_TOKENS))
    counts = {"oftenzq": 10, "twicezq": 2, "oncezq": 1, "neverzq": 0}
    corpus = [frequent_text] * 11 + [
        f"{word} " * count for word, count in counts.items()
    ]
    model = train_masked_model(corpora.texts(spark, list(enumerate(corpus))))
    rows = [*enumerate(counts), (4, "oftenzq oftenzq"), (4, "oncezq oncezq")]
    scores = sorted(
        score_pseudo_likelihood(corpora.texts(spark, rows), model).collect()
    )
    often, twice, once, never, both_once, both_often = (
        row.log_likelihood for row in scores
    )
    log_ratios = [often - once, twice - once, both_often - both_once]
    assert np.exp(log_ratios) == pytest.approx([10, 2, 100], rel=1e-4)
    assert never < once


@pytest.mark.parametrize("epochs", [2, 3])
def test_each_word_is_a_training_target_exactly_once(spark, monkeypatch, epochs):
    targets, rng = [], np.random.default_rng(0)

    def map_partitions_with_local_run(df, partition_fn, schema):
        table = df.toArrow()
        # Row order after a shuffle can differ between epochs.
        list(partition_fn(table.take(rng.permutation(len(table))).to_batches(7)))
        return map_partitions(df, partition_fn, schema)

    monkeypatch.setattr(
        pseudo_likelihood, "map_partitions", map_partitions_with_local_run
    )
    monkeypatch.setattr(
        pseudo_likelihood.Trainer, "learn", lambda *args: targets.extend(args[-1])
    )
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    rows = [(n, " ".join(f"text{n}word{i}" for i in range(n))) for n in range(50)]
    train_masked_model(corpora.texts(spark, rows), epochs)
    assert len(targets) == len(set(targets)) == sum(range(50))


def test_scores_every_edge_case_row(spark, model):
    long_text = generate_phrases(1, 40_000)
    rows = [
        (1, None),
        (2, " ... "),
        (3, long_text),
        (3, long_text),
        (None, "never seen"),
    ]
    actual = corpora.sorted_rows(
        score_pseudo_likelihood(corpora.texts(spark, rows), model)
    )
    assert actual[:2] == [(1, 0, 0.0, None), (2, 0, 0.0, None)]
    assert actual[2] == pytest.approx(actual[3]) and actual[2][1] == 120_000
    assert actual[2][3] < actual[4][3] < math.inf


def test_handles_empty_input(spark):
    empty_model = train_masked_model(corpora.texts(spark, []))
    (row,) = score_pseudo_likelihood(
        corpora.texts(spark, [(1, "some words")]), empty_model
    ).collect()
    assert row.perplexity == pytest.approx(N_TOKENS, rel=1e-4)
    assert score_pseudo_likelihood(corpora.texts(spark, []), empty_model).isEmpty()
