import pytest

from chatwarden.llm.language_id import identify_languages, page_evidence
from chatwarden.llm.language_profiles import train_profiles
from tests.llm import corpora

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
EVIDENCE_SCHEMA = "name string, text string, declared string, host string"
LANGUAGES = list(corpora.SYLLABLES)
# Appears once in every training text, so it carries no language signal.
NEUTRAL_WORD = "kiwi"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, f"{corpora.generate_text(n, 300, lang)[:1000]} {NEUTRAL_WORD}", lang)
        for n, lang in enumerate(LANGUAGES * 20)
    ]
    rows += [(100, None, "en"), (101, "x", None), (102, "x", "not a code"), rows[0]]
    return train_profiles(corpora.make_df(spark, rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def verdicts(spark, profiles):
    rows = [
        (
            f"known {lang}",
            corpora.generate_text(1000 + n, 25, lang),
            lang,
            f"www.{lang}-site.org",
        )
        for n, lang in enumerate(LANGUAGES * 40)
    ]
    rows += [
        ("by host", NEUTRAL_WORD, None, "WWW.fr-site.org"),
        ("by domain", NEUTRAL_WORD, None, "new.de-site.org"),
        ("by suffix", NEUTRAL_WORD, None, "unseen.fr"),
        ("by markup", NEUTRAL_WORD, "DE-at", None),
        ("against all", corpora.generate_text(1, 200, "en"), "fr", "www.fr-site.org"),
        (
            "mostly at the end",
            f"{corpora.generate_text(1, 9000)} {corpora.generate_text(2, 60_000, 'de')}",
            "",
            "",
        ),
        (
            "foreign",
            "Это выдуманный текст на незнакомом языке",
            "ru",
            "www.en-site.org",
        ),
        ("null", None, None, "www.fr-site.org"),
        ("no letters", "12 + 34", None, None),
        (None, corpora.generate_text(3, 30, "fr"), None, None),
    ]
    predictions = identify_languages(
        corpora.make_df(spark, rows, EVIDENCE_SCHEMA), profiles, "name"
    ).collect()
    assert len(predictions) == len(rows)
    return predictions


def test_identifies_language_of_held_out_texts(verdicts):
    held_out = [row for row in verdicts if str(row.name).startswith("known")]
    assert all(
        row.name == f"known {row.text_language}" and row.accepted for row in held_out
    )


@pytest.mark.parametrize(
    ("name", "language", "accepted"),
    [
        ("by host", "fr", True),
        ("by domain", "de", True),
        ("by suffix", "fr", True),
        ("by markup", "de", True),
        ("against all", "en", True),
        ("mostly at the end", "de", True),
        ("foreign", "und", False),
        ("null", "fr", False),
        (None, "fr", True),
    ],
)
def test_combines_text_markup_and_host_evidence(verdicts, name, language, accepted):
    assert [(r.language, r.accepted) for r in verdicts if r.name == name] == [
        (language, accepted)
    ]


def test_rejects_text_without_letters(verdicts):
    (row,) = (row for row in verdicts if row.name == "no letters")
    assert (row.text_language, row.accepted) == ("und", False)


def test_page_evidence_extracts_text_declared_language_and_host(spark):
    html = '<HTML class=x LANG="fr-CA"><script>var a</script><nav>Home</nav><p>Bon&nbsp;jour<!-- x'
    rows = [
        (1, "https://me@www.example.fr:80/a?b", html),
        (2, None, None),
        (3, "nowhere", ""),
    ]
    evidence = page_evidence(
        corpora.make_df(spark, rows, "page_id bigint, url string, html string")
    )
    first, *others = sorted(evidence.collect())
    assert first.text.split() == ["Bon", "jour"]
    assert (first.declared, first.host) == ("fr", "www.example.fr")
    assert others == [(2, None, None, None), (3, "", "", "")]


def test_handles_empty_training_set_and_empty_input(spark):
    empty_profiles = train_profiles(corpora.make_df(spark, [], LABELLED_SCHEMA))
    evidence = corpora.make_df(spark, [("a", "text", "en", "a.de")], EVIDENCE_SCHEMA)
    assert identify_languages(evidence, empty_profiles, "name").collect() == [
        ("a", "und", 1.0, "und", False)
    ]
    assert identify_languages(
        corpora.make_df(spark, [], EVIDENCE_SCHEMA), empty_profiles, "name"
    ).isEmpty()
