"""Tests for word list masking. All texts are synthetic."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatwarden.functions.masks import normalise_for_search
from chatwarden.functions.text import normalise_word, tokens, normalise_text
from chatwarden.operators.changelog import RuleHistory
from chatwarden.operators.wordlist import MAX_INLINE_BYTES, WordList
from chatwarden.plans import word_curation, word_usage
from chatwarden.sources.schemas import CHAT_MESSAGES
from tests.support import brute_force
from tests.support.tables import (
    at,
    make_chat_message,
    make_df_from_columns,
    make_df,
    make_log_record,
    make_active_rules,
    collect_tuples,
    write_dataset,
)


def mask_texts(spark, entries, texts, **limits):
    entries_df = WordList.current(make_df(spark, make_active_rules(*entries))).entries
    messages = [make_chat_message(i, "a", "b", text) for i, text in enumerate(texts)]
    masked_df = WordList(entries_df, **limits).mask(
        make_df(spark, messages, CHAT_MESSAGES)
    )
    return [
        text
        for _, text in sorted(
            collect_tuples(masked_df.select("message_no", "masked_text"))
        )
    ]


@pytest.mark.parametrize(
    ("entries", "text", "expected"),
    [
        pytest.param([], "abc", "abc", id="no entries"),
        pytest.param([""], "ab cd", "ab cd", id="empty entry"),
        pytest.param(["a"], None, None, id="null text"),
        pytest.param(
            ["SPAM"], "spam spam spam", "**** **** ****", id="every occurrence"
        ),
        pytest.param(
            ["спам"], "СПАМ Спам спамер", "**** **** спамер", id="whole words"
        ),
        pytest.param(
            ["спам"], "спам_1 спам1 спам-бот", "спам_1 спам1 ****-бот", id="boundaries"
        ),
        pytest.param(["straße"], "STRASSE", "STRASSE", id="no expanding case folding"),
        pytest.param(["straße"], "STRAẞE", "******", id="capital sharp s"),
        pytest.param(["in"], "İN", "**", id="dotted i"),
        pytest.param(["ёж"], "ёж еж е\u0308ж", "** еж е\u0308ж", id="no normalisation"),
        pytest.param(
            ["a.b", "a\\Eb", "$1"],
            "axb a.b a\\Eb x$1",
            "axb *** **** x**",
            id="literal",
        ),
        pytest.param(
            ["c++"], "c++ is c++x", "c++ is ***x", id="punctuation at the edge"
        ),
        pytest.param(["😀"], "x 😀 y a😀b", "x 😀 y a**b", id="two units for an emoji"),
        pytest.param(
            ["bad", "bad word"], "bad word", "*** word", id="shorter entry first"
        ),
        pytest.param(["b a", "a c"], "b a c", "b ***", id="byte order decides"),
        pytest.param(["ｚ 𐐨", "𐐨 a"], "ｚ 𐐨 a", "**** a", id="not UTF-16 order"),
        pytest.param(
            ["bad", "x *** y"], "x bad y", "*******", id="match made by masking"
        ),
        pytest.param(
            ["bad", "~***~"], "x~bad~y", "x*****y", id="wordless match made by masking"
        ),
    ],
)
def test_masking_cases(spark, entries, text, expected):
    assert mask_texts(spark, entries, [text]) == [expected]


_TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "b", "ab", " ", " ", "*", "**", "-", "_", "ς", "Σ", "𐐨", "😀"]
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    entries=st.lists(
        st.lists(_TEXT_FRAGMENTS, max_size=4).map("".join), min_size=8, max_size=25
    ),
    texts=st.lists(
        st.lists(_TEXT_FRAGMENTS, max_size=14).map("".join), min_size=40, max_size=60
    ),
)
def test_inline_and_join_masking_match_reference_implementation(spark, entries, texts):
    expected = [brute_force.mask(text, set(entries)) for text in texts]
    assert mask_texts(spark, entries, texts) == expected
    assert mask_texts(spark, entries, texts, max_inline_bytes=0) == expected


@pytest.mark.parametrize(
    "filler",
    [
        pytest.param(
            [f"w{n}" for n in range(MAX_INLINE_BYTES // 100)], id="many entries"
        ),
        pytest.param(["w" * 1000], id="long entry"),
    ],
)
def test_large_word_list_is_not_truncated(spark, filler):
    last_entry = filler[-1]
    assert mask_texts(spark, ["bad", *filler], [f"bad ok {last_entry}"]) == [
        f"*** ok {'*' * len(last_entry)}"
    ]


def test_masks_all_matches_in_long_text(spark):
    assert mask_texts(spark, ["bad"], ["bad ok " * 100_000]) == ["*** ok " * 100_000]


@pytest.mark.parametrize("max_inline_bytes", [0, MAX_INLINE_BYTES])
def test_entry_validity_period_includes_start_and_excludes_end(spark, max_inline_bytes):
    log_df = make_df(
        spark,
        [
            make_log_record(0, "bad", "true", at(hours=1)),
            make_log_record(1, "bad", None, at(hours=3)),
        ],
    )
    word_list = WordList(RuleHistory(log_df, "entry").periods(), max_inline_bytes)
    messages = [
        make_chat_message(hour, "a", "b", "bad", at(hours=hour)) for hour in range(4)
    ]
    masked_df = word_list.mask(make_df(spark, messages, CHAT_MESSAGES)).select(
        "message_no", "masked_text"
    )
    assert sorted(collect_tuples(masked_df)) == [
        (0, "bad"),
        (1, "***"),
        (2, "***"),
        (3, "bad"),
    ]


def test_case_equivalent_characters_normalise_to_same_search_term(spark):
    """Case variants must share a search term, or the index lookup would miss matching entries."""
    java_character = spark._jvm.java.lang.Character
    to_upper = java_character.toUpperCase
    to_lower = java_character.toLowerCase
    cased = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if c.upper() != c or c.lower() != c
    ]
    folded = [chr(to_lower(to_upper(ord(letter)))) for letter in cased]
    pairs_df = make_df_from_columns(spark, letter=cased, folded=folded)
    assert (
        pairs_df.filter(
            normalise_for_search("letter") != normalise_for_search("folded")
        ).collect()
        == []
    )


def test_tokenisation_and_normalisation(spark):
    text = F.lit("ΦΙΣ.Α  c_п4ааm, one 2")
    row = (
        spark.range(1)
        .select(tokens(text), normalise_text(text), normalise_text(F.lit("a b c d")))
        .first()
    )
    assert tuple(row) == (
        ["φις", "α", "c_п4ааm", "one", "2"],
        "φις α c_п4ааm one 2",
        None,
    )
    assert (
        spark.range(1)
        .select(normalise_word(F.lit("5_Р4аam" + "m" * 50_000)))
        .first()[0]
        == "spam"
    )


def test_reports_do_not_truncate_long_texts_or_words(spark, tmp_path):
    text = "b a c " * 50_000 + "rot" + "t" * 200_000 + "en roten"
    messages = [make_chat_message(1, "ann", "bob", text)]
    rules = make_active_rules("a c", "b a", "rotten")
    data_dir = write_dataset(tmp_path, chat_messages=messages, word_log=rules)
    span_stats_df = word_usage.mask_spans(spark, data_dir).agg(
        F.count("*"), F.max("start_pos")
    )
    assert collect_tuples(span_stats_df) == [(50_000, 6 * 49_999 + 2)]
    assert word_usage.mask_overlap_leaks(spark, data_dir).first().n_exposed == 50_000
    assert word_curation.word_disguises(spark, data_dir).count() == 2
    assert collect_tuples(word_curation.word_near_spellings(spark, data_dir)) == [
        ("rotten", "roten", 1, 1)
    ]
