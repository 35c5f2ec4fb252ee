"""Prefilters reduce work without changing results. All users and messages are synthetic."""

import pytest

from chatwarden.operators.bloom import MAX_BROADCAST_WORDS, split_by_bloom_filter
from chatwarden.operators.verdicts import Rules
from chatwarden.sources.inputs import Dataset
from tests.support.tables import assert_same_rows, make_df_from_columns


@pytest.mark.parametrize(
    ("max_words", "most_suspects"), [(MAX_BROADCAST_WORDS, 5200), (50, 15_001)]
)
def test_bloom_split_preserves_rows_and_has_no_false_negatives(
    spark, max_words, most_suspects
):
    lookup_keys = [None, *range(0, 15_000, 3)]
    df = make_df_from_columns(spark, key=[None, *range(15_000)] * 2)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, make_df_from_columns(spark, key=lookup_keys), "key", max_words
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    candidate_keys = {row.key for row in candidates_df.collect()}
    assert candidate_keys >= set(lookup_keys) and len(candidate_keys) <= most_suspects


@pytest.mark.parametrize("judge", [Rules.judge, Rules.judge_when_stamped])
def test_block_prefilter_does_not_change_verdicts(spark, awkward_data, judge):
    dataset = Dataset(spark, awkward_data)
    rules = Rules.of(dataset)
    messages_df = dataset.read("chat_messages")
    assert_same_rows(
        judge(rules, messages_df, prefilter=True), judge(rules, messages_df)
    )
