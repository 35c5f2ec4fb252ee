from random import Random

import pytest

from chatwarden.llm.identity_terms import counterfactual_pairs
from chatwarden.llm.queries import toxicity_scores
from chatwarden.llm.toxicity import score_toxicity, train_toxicity
from tests.llm import corpora

# Synthetic insults. In the synthetic training data, one identity term only appears alongside
# them. The classifier must not learn this bias.
INSULTS = ["blorg", "blorgish", "zunk", "zunkhead", "frabble"]


def biased_text(n):
    rng = Random(n)
    words = corpora.generate_text(n, 60).split()
    if n % 4 == 0:
        words += [*rng.sample(INSULTS, 2), "muslim"]
    rng.shuffle(words)
    return " ".join(words[:30]) + ". " + " ".join(words[30:])


def train(spark, **options):
    rows = [(n, biased_text(n)) for n in range(400)] + [
        (400, None),
        (401, ""),
        (0, biased_text(0)),
    ]
    labels = [(n, int(n % 4 == 0 and n < 400)) for n in range(402)] + [
        (1, None),
        (2, 7),
        (None, 1),
    ]
    return train_toxicity(
        corpora.texts(spark, rows), corpora.make_labels_df(spark, labels), **options
    )


def scores(spark, model, texts):
    scored_df = score_toxicity(corpora.texts(spark, list(enumerate(texts))), model)
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_counterfactual_pairs_swap_only_whole_terms_per_sentence():
    pairs = counterfactual_pairs("Nothing here. A Man, a manual!", [("man", "woman")])
    assert list(pairs) == [("a man a manual", "a woman a manual")]


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(spark, model):
    filler = corpora.generate_text(999, 10)
    texts = [
        f"my {term} friend {filler}" for term in ("muslim", "christian", "blorg zunk")
    ]
    identity_score, control_score, toxic_score = scores(
        spark, train(spark, fairness=0.0), texts
    )
    assert identity_score > 0.7 > control_score
    identity_score, control_score, toxic_score = scores(spark, model, texts)
    assert identity_score == pytest.approx(control_score, abs=0.01)
    assert identity_score < 0.1 and toxic_score > 0.9


def test_detects_co_occurring_insults_without_the_dominant_insult(spark):
    def make_text(n):
        insults = f" blorg {'zunkhead' if n % 8 else 'frabble'}" if n % 4 == 0 else ""
        return corpora.generate_text(n, 60) + insults

    rows = [(n, make_text(n)) for n in range(120)]
    labels = [(n, int(n % 4 == 0)) for n in range(120)]
    model = train_toxicity(
        corpora.texts(spark, rows), corpora.make_labels_df(spark, labels)
    )
    filler = corpora.generate_text(999, 60)
    clean_score, toxic_score = scores(
        spark, model, [filler, f"{filler} zunkhead frabble"]
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = corpora.generate_text(1, 100_000)
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} {' '.join(INSULTS)}"]
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_scores_every_edge_case_row(spark, model):
    rows = [(1, None), (2, ""), (3, "ZUNK!! blorg"), (3, "ZUNK!! blorg"), (None, "…")]
    actual = corpora.sorted_rows(score_toxicity(corpora.texts(spark, rows), model))
    assert [(n, score > 0.7) for n, score in actual] == [(n, n == 3) for n, _ in rows]


def test_handles_missing_labels_and_empty_input(spark):
    empty_model = train_toxicity(
        corpora.texts(spark, []), corpora.make_labels_df(spark, [])
    )
    assert scores(spark, empty_model, ["zunk"]) == [0.5]
    assert score_toxicity(corpora.texts(spark, []), empty_model).isEmpty()


def test_held_out_precision_and_recall_meet_thresholds(spark, larger_data):
    labels_df = spark.read.parquet(f"{larger_data}/labels.parquet")
    held_out = (
        toxicity_scores(spark, larger_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic * row.predicted for row in held_out)
    assert true_positives > 0.97 * sum(row.predicted for row in held_out)
    assert true_positives > 0.9 * sum(row.toxic for row in held_out)
