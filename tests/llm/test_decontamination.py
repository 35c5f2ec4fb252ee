import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from chatwarden.llm.decontamination import LeakSearchConfig, find_leaks
from chatwarden.llm.window_hashes import WINDOW_SIZES, window_fingerprints
from tests.llm import corpora

ITEMS_SCHEMA = "item_id bigint, text string"


def distinct_words(prefix, count):
    return [f"{prefix}w{n}" for n in range(count)]


def simhash(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def shingles(words):
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force_leaks(documents, items, min_similarity):
    """Compare every span of every document with every item that it shares a shingle with."""
    shingle_counts = Counter(shingle for item in items for shingle in shingles(item))
    for item_id, item in enumerate(items):
        weights = {
            s: math.log1p(len(items) / shingle_counts[s]) for s in shingles(item)
        }
        width, total_weight = len(item) + 2 * (len(item) // 8 + 2), math.fsum(
            weights.values()
        )
        for doc_id, words in enumerate(documents):
            span_weights = {
                start: math.fsum(
                    weights.get(s, 0) for s in shingles(words[start : start + width])
                )
                for start in range(len(words))
                if tuple(words[start : start + 5]) in weights
            }
            similarity = round(max(span_weights.values(), default=0) / total_weight, 9)
            if similarity >= min_similarity:
                yield doc_id, item_id, similarity, max(
                    span_weights, key=span_weights.get
                )


def test_window_fingerprints_match_simhash_and_fit_jit_method_size_limit(spark, capsys):
    rng = Random(0)
    arrays = [[rng.getrandbits(64) - 2**63 for _ in range(n)] for n in (0, 1, 9, 70)]
    arrays.append([-1] * 57)
    df = corpora.make_df(
        spark, list(enumerate(arrays)), "n bigint, words array<bigint>"
    )
    windows = window_fingerprints(df.select("n", "words"), WINDOW_SIZES, stride=4).drop(
        "words"
    )
    assert sorted((*row[:3], row.fingerprint % 2**64) for row in windows.collect()) == [
        (n, start, size, simhash(words[start : start + size]))
        for n, words in enumerate(arrays)
        for start in range(0, len(words), 4)
        for size in WINDOW_SIZES
        if start + size <= len(words)
    ]
    windows.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_finds_copies_across_lengths_and_offsets(spark):
    items = {n: distinct_words(f"i{n}", n) for n in (4, 5, 7, 8, 12, 19, 20, 60, 200)}
    rows, expected = [], []
    for item_id, words in items.items():
        for offset in range(5):
            rows.append(
                (
                    len(rows),
                    f"{corpora.generate_text(offset, offset)} {', '.join(words).upper()}!",
                )
            )
            expected += [(len(rows) - 1, item_id, 1.0, offset)] * (item_id > 4)
    item = " ".join(items[20])
    rows += [
        (100, f"{corpora.generate_text(1, 40_000)} {item} and {item}"),
        rows[-1],
        (None, item),
    ]
    rows += [(101, None), (102, ""), (103, " ".join(items[60][:30])), (104, item[::-1])]
    benchmark = [(n, " ".join(words)) for n, words in items.items()]
    benchmark += [benchmark[2], (300, None), (301, ""), (None, item)]
    leaks = find_leaks(
        corpora.texts(spark, rows),
        corpora.make_df(spark, benchmark, ITEMS_SCHEMA),
        LeakSearchConfig(shard_rows=2500),
    )
    assert sorted(map(tuple, leaks.collect())) == [*expected, (100, 20, 1.0, 40_000)]


def test_finds_edited_copies_iff_similarity_meets_threshold(spark):
    template = distinct_words("t", 8)
    item = template + distinct_words("a", 32)
    other_item = template + distinct_words("b", 32)
    rng, edited_copies = Random(3), []
    for n in range(80):
        edit_positions = rng.sample(range(len(item)), 1 + n % 2)
        edited_copies.append(
            [f"x{n}" if i in edit_positions else word for i, word in enumerate(item)]
        )
    weights = {
        s: math.log(1 + 2 / (1 + (s in shingles(other_item)))) for s in shingles(item)
    }
    expected = {
        n: sum(weights.get(s, 0) for s in shingles(words)) / sum(weights.values())
        for n, words in enumerate(edited_copies)
    }
    expected = {
        n: similarity for n, similarity in expected.items() if similarity >= 0.8
    }
    leaks = find_leaks(
        corpora.texts(
            spark, [(n, " ".join(words)) for n, words in enumerate(edited_copies)]
        ),
        corpora.make_df(
            spark, [(0, " ".join(item)), (1, " ".join(other_item))], ITEMS_SCHEMA
        ),
    )
    assert dict(leaks.select("doc_id", "similarity").collect()) == pytest.approx(
        expected
    )
    assert len(expected) > 33


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(min_similarity=0.5, shard_rows=300)]
)
def test_leaks_with_insertions_and_deletions_match_brute_force(spark, search):
    # Synthetic items and edits. Some items share a template, and one is a repeated phrase.
    items = [distinct_words(f"i{n}", n) for n in (9, 14, 24, 37, 59, 130)]
    items += [distinct_words("t", 12) + distinct_words(prefix, 20) for prefix in "abc"]
    items.append(distinct_words("r", 7) * 4)
    rng, documents = Random(5), []
    for item in items:
        n_trimmed = len(item) * 15 // 100
        middle = len(item) // 2
        copies = [
            item[n_trimmed:],
            item[:-n_trimmed],
            item[:middle] + item[middle + 1 :],
        ]
        copies += [
            item[middle:] + item[:middle],
            item[n_trimmed:] + distinct_words("y", 50) + item,
        ]
        for count in (3, 5, 10, 11, 40):
            for position in (middle, rng.randrange(len(item))):
                copies.append(
                    item[:position] + distinct_words("x", count) + item[position:]
                )
        for copy in copies:
            before, after = (
                distinct_words(prefix, rng.randrange(200)) for prefix in "pq"
            )
            documents += [copy, before + copy + after]
    leaks = find_leaks(
        corpora.texts(spark, list(enumerate(map(" ".join, documents)))),
        corpora.make_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA),
        search,
    )
    actual = [
        (*row[:2], round(row.similarity, 9), row.word_start) for row in leaks.collect()
    ]
    expected = sorted(brute_force_leaks(documents, items, search.min_similarity))
    assert len(actual) == len(expected) > 100
    assert sorted(actual) == expected


def test_no_query_broadcasts_more_than_one_shard(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    # Two variants of the same item, assigned to different shards.
    variants = [" ".join(distinct_words(prefix, 5)) for prefix in "ab"]
    leaks = find_leaks(
        corpora.texts(spark, [(1, "so " + " and ".join(variants))]),
        corpora.make_df(spark, [(7, variant) for variant in variants], ITEMS_SCHEMA),
        LeakSearchConfig(shard_rows=1),
    )
    assert list(map(tuple, leaks.collect())) == [(1, 7, 1.0, 1)]
    broadcasts_per_shard = 2  # The index and the items.
    broadcast_counts = [plan.count("strategy=broadcast") for plan in plans]
    assert [count for count in broadcast_counts if count] == [
        broadcasts_per_shard
    ] * len(variants)


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    rows = [(1, corpora.generate_text(0, 9))]
    assert find_leaks(
        corpora.texts(spark, []), corpora.make_df(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        corpora.texts(spark, rows), corpora.make_df(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
