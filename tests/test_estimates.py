"""Check that estimates and samples match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from chatwarden.operators.verdicts import Rules
from chatwarden.plans import estimates
from chatwarden.plans.conduct import review_sample
from chatwarden.sources.inputs import Dataset
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    make_chat_message,
    collect_tuples,
    write_dataset,
)


@pytest.fixture(scope="module", params=["larger_data", "awkward_data"])
def data(spark, request):
    return Dataset(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def judged(data):
    return Rules.of(data).judge(data.read("chat_messages")).toArrow().to_pylist()


def test_audience_counts_are_within_five_percent(spark, data, judged):
    groups = defaultdict(list)
    for row in judged:
        week_start = row["record_ts"].date() - timedelta(
            days=row["record_ts"].weekday()
        )
        for period in (week_start.isoformat(), "all"):
            groups[period, row["outcome"]].append(row)
    result = collect_tuples(estimates.audience_counts_approx(spark, data.root))
    assert len(result) == len(groups)
    for period, outcome, n_messages, *estimated in result:
        rows = groups[period, outcome]
        columns = ("sender_id", "recipient_id", "pair_key")
        exact = [len({row[column] for row in rows} - {None}) for column in columns]
        assert n_messages == len(rows)
        assert estimated == pytest.approx(exact, rel=0.05)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data, judged):
    delays_by_day = defaultdict(list)
    for row in judged:
        if row["sent_at"]:
            delay = (row["record_ts"] - row["sent_at"]) // timedelta(microseconds=1)
            delays_by_day[row["record_ts"].date()].append(delay)
    result = collect_tuples(estimates.arrival_delay_approx(spark, data.root))
    assert len(result) == len(delays_by_day)
    for day, count, *quantiles, max_delay in result:
        delays = sorted(delays_by_day[day])
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_finds_all_frequent_blocked_tokens(spark, data, judged):
    texts = [row["message_text"] for row in judged if row["outcome"] == "blocked"]
    counts = Counter(token for text in texts for token in brute_force.tokens(text))
    banned = {
        entry.lower()
        for entry in brute_force.active_keys(collect_tuples(data.read("word_log")))
    }
    error_bound = 0.00025 * counts.total()
    result = collect_tuples(estimates.blocked_tokens_approx(spark, data.root))
    assert {token for token, n in counts.items() if n >= 2 * error_bound} <= {
        row[0] for row in result
    }
    for token, estimate, is_banned in result:
        assert (
            counts[token] >= error_bound
            and abs(estimate - counts[token]) <= error_bound
        )
        assert is_banned == (token in banned)


def test_token_counts_stay_within_error_bound_when_sketch_overflows(spark):
    # `common` makes up 1% of the tokens; nearly all others occur once.
    token_expr = "CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 200 = 1 THEN 'rare' ELSE string(id) END"
    messages_df = spark.range(100_000, numPartitions=7).selectExpr(
        f"{token_expr} AS message_text"
    )
    ((token, estimate),) = collect_tuples(
        estimates.frequent_tokens(messages_df, min_share=0.01)
    )
    assert token == "common" and 1000 <= estimate < 1000 * 4 / 3


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data, judged):
    result = estimates.block_prefilter_approx(spark, data.root).toArrow()
    pair_counts = Counter(
        (row["pair_key"], row["outcome"] == "blocked") for row in judged
    )
    exact = [(key, count, blocked) for (key, blocked), count in pair_counts.items()]
    assert_same_rows(result.drop_columns("maybe_blocked"), exact)
    confusion_matrix = Counter(
        (blocked, predicted) for _, _, blocked, predicted in collect_tuples(result)
    )
    assert set(confusion_matrix) <= {(True, True), (False, True), (False, False)}
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 5


def test_saved_prefilter_uses_under_three_bytes_per_key(spark, data, tmp_path):
    estimates.build_block_prefilter(spark, data.path("block_log"), str(tmp_path))
    size_bytes = sum(
        file.stat().st_size for file in Path(tmp_path, "prefilter").glob("*.parquet")
    )
    assert (
        size_bytes
        <= 3 * len(brute_force.active_keys(collect_tuples(data.read("block_log"))))
        + 1024
    )


def test_sample_draws_up_to_twenty_weighted_rows_per_stratum(spark, data, judged):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in judged:
        strata[row["record_ts"].date(), row["outcome"]].add(row["message_no"])
    for day, outcome, *sample_row in collect_tuples(review_sample(spark, data.root)):
        samples[day, outcome].append(sample_row)
    assert samples.keys() == strata.keys()
    for stratum, population in strata.items():
        ranks, message_nos, sizes, weights = zip(*sorted(samples[stratum]), strict=True)
        assert ranks == tuple(range(1, min(20, len(population)) + 1))
        assert len(set(message_nos) & population) == len(ranks)
        assert set(sizes) == {len(population)} and sum(weights) == pytest.approx(
            len(population)
        )


def test_sample_is_independent_of_row_order(spark, tmp_path):
    messages = [
        make_chat_message(message_no, "ann", "bob", "made up")
        for message_no in range(200)
    ]
    ordered_dir = write_dataset(tmp_path / "forwards", chat_messages=messages)
    reversed_dir = write_dataset(tmp_path / "backwards", chat_messages=messages[::-1])
    assert_same_rows(
        review_sample(spark, ordered_dir), review_sample(spark, reversed_dir)
    )
