import pytest

from chatwarden.llm.quality import CoTrainingConfig, score_quality
from tests.llm import corpora

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, lang string"


def document(n):
    """Build a synthetic document. Every third one is junk, with different noise from ID 150 on."""
    text = corpora.generate_text(n, 80)
    if n % 3:
        return (n, text, "library", "en")
    return (n, text.replace(" ", " | " if n < 150 else "## "), "link farm", "en")


def scores(spark, rows, **config):
    labels_df = corpora.make_labels_df(
        spark, [(n, int(n % 3 > 0)) for n in range(150)] + [(151, None)]
    )
    documents_df = corpora.make_df(spark, rows, DOCUMENTS_SCHEMA)
    return score_quality(
        documents_df, labels_df, plan=CoTrainingConfig(**config)
    ).collect()


@pytest.fixture(scope="module")
def co_trained(spark):
    edge_cases = [
        (900, None, None, None),
        (901, "", "", ""),
        (None, "no id", "library", "en"),
    ]
    edge_cases += [(902, corpora.generate_text(0, 80_000), "library", "en")] * 2
    return scores(spark, [*map(document, range(600)), *edge_cases])


def filter_unlabelled(rows):
    return [row for row in rows if row.doc_id in range(150, 600)]


def test_classifies_held_out_documents_correctly(co_trained):
    assert all(
        (row.score > 0.5) == (row.doc_id % 3 > 0)
        for row in filter_unlabelled(co_trained)
    )


def test_content_view_learns_new_junk_pattern_from_metadata_view(spark, co_trained):
    def count_detected_junk(rows):
        return sum(
            row.content_score < 0.5
            for row in filter_unlabelled(rows)
            if row.doc_id % 3 == 0
        )

    baseline = scores(spark, list(map(document, range(600))), rounds=0)
    assert count_detected_junk(baseline) < 50 and count_detected_junk(co_trained) > 140


def test_scores_every_edge_case_row(co_trained):
    edge_cases = [row for row in co_trained if row.doc_id not in range(600)]
    assert sorted((row.doc_id for row in edge_cases), key=str) == [
        900,
        901,
        902,
        902,
        None,
    ]
    assert all(0 <= score <= 1 for row in edge_cases for score in row[1:])


def test_handles_missing_labels_and_empty_input(spark):
    assert scores(spark, [document(500)]) == [(500, 0.5, 0.5, 0.5)]
    assert scores(spark, []) == []
