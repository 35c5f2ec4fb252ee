import pytest

import corpus_pipeline
from tests.llm import corpora

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = corpora.generate_text("item", 14)


def document(doc_id, text):
    return (doc_id, text, "en", "site", len(text or ""))


CLEAN_DOCS = [document(n, corpora.generate_text(n, 60)) for n in range(90)]
# The toxic terms are synthetic.
TOXIC_DOCS = [
    document(n, f"{corpora.generate_text(n, 60)} zunk blorg") for n in range(90, 130)
]
UNKNOWN_LANGUAGE_DOC = document(200, "Это выдуманный текст на незнакомом языке")[:2] + (
    None,
    None,
    None,
)
NEAR_DUPLICATE_DOC = document(201, CLEAN_DOCS[3][1].upper())
CONTAMINATED_DOC = document(202, f"{corpora.generate_text(202, 30)} {ITEM}")
BLANK_DOCS = [document(203, None), document(204, "")]
LONG_DOC = document(205, corpora.generate_text(205, 30_000))
ALL_DOCS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    UNKNOWN_LANGUAGE_DOC,
    NEAR_DUPLICATE_DOC,
    CONTAMINATED_DOC,
    *BLANK_DOCS,
    LONG_DOC,
    CLEAN_DOCS[0],
    document(None, "an in on"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    tables = {
        "documents": (ALL_DOCS, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id bigint, toxic int"),
        "benchmark": ([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, rows_and_schema in tables.items():
        corpora.make_df(spark, *rows_and_schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("toxicity", TOXIC_DOCS),
        ("language_id", [UNKNOWN_LANGUAGE_DOC, *BLANK_DOCS]),
        ("simhash_near_dedup", [NEAR_DUPLICATE_DOC, BLANK_DOCS[1], CLEAN_DOCS[0]]),
        ("benchmark_decontamination", [CONTAMINATED_DOC]),
    ],
)
def test_each_filter_removes_only_expected_documents(spark, folder, name, removed):
    expected = ALL_DOCS[:-1]
    for row in removed:
        expected.remove(row)
    actual = dict(corpus_pipeline.STAGES)[name](
        spark, corpora.make_df(spark, ALL_DOCS, DOCUMENTS_SCHEMA), folder
    )
    assert corpora.sorted_rows(actual) == sorted(expected, key=repr)


def test_only_clean_documents_are_packed(spark, folder):
    packed = (
        corpus_pipeline.run(spark, folder)
        .filter("start = 0")
        .select("doc_id")
        .collect()
    )
    assert sorted(doc_id for (doc_id,) in packed) == [
        row[0] for row in [*CLEAN_DOCS, LONG_DOC]
    ]


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, corpora.make_df(spark, [], DOCUMENTS_SCHEMA), folder
        ).isEmpty()
