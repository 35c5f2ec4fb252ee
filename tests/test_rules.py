"""Tests for deriving rule state from changelogs and matching messages against the blocklist."""

import random

import pytest

from chatwarden.operators.blocking import flag_blocked
from chatwarden.operators.changelog import (
    HOT_KEY_THRESHOLD,
    RuleHistory,
    active_keys,
    rule_table,
)
from chatwarden.sources.schemas import CHAT_MESSAGES
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    at,
    make_chat_message,
    make_df_from_columns,
    make_df,
    make_log_record,
    make_active_rules,
    collect_tuples,
)


def test_key_is_active_only_if_value_at_highest_offset_is_true(spark):
    changelog = [
        make_log_record(1, "late", "false", at(days=2)),
        make_log_record(2, "late", "true", at(days=1)),
        make_log_record(3, "deleted", "true"),
        make_log_record(4, "deleted", None),
        make_log_record(5, "shouted", "true"),
        make_log_record(6, "shouted", "TRUE"),
        make_log_record(7, None, "true"),
    ]
    assert_same_rows(active_keys(make_df(spark, changelog), "key"), [("late",)])


def test_blocks_are_directional_and_match_on_concatenated_key(spark):
    blocks_df = make_df(spark, make_active_rules("alice:bob", "a:b:c", "alice:null"))
    expected_by_pair = {
        ("bob", "alice"): True,
        ("alice", "bob"): False,
        ("Bob", "alice"): False,
        ("c", "a:b"): True,
        ("b:c", "a"): True,
        (None, "alice"): True,
        (None, None): False,
    }
    messages_df = make_df(
        spark,
        [make_chat_message(1, *pair, "hi") for pair in expected_by_pair],
        CHAT_MESSAGES,
    )
    flagged_df = flag_blocked(messages_df, blocks_df).select(
        "sender_id", "recipient_id", "is_blocked"
    )
    assert_same_rows(
        flagged_df,
        [(*pair, is_blocked) for pair, is_blocked in expected_by_pair.items()],
    )


@pytest.mark.parametrize(
    "busy_above", [0, 50, HOT_KEY_THRESHOLD], ids=["all", "one", "none"]
)
def test_rule_history_matches_replay_regardless_of_hot_key_threshold(spark, busy_above):
    rng = random.Random(1)
    keys = ["hot"] * 4 + ["a", "b", "c", None]
    changelog = [
        make_log_record(
            offset,
            rng.choice(keys),
            rng.choice(["true", "true", "false", None]),
            at(minutes=offset // 3 - rng.choice([0] * 9 + [7])),
        )
        for offset in range(240)
    ]
    lookups = [
        (key, at(minutes=minute))
        for key in ["hot", "a", "z"]
        for minute in range(-9, 85)
    ] * 2
    lookups_df = make_df_from_columns(
        spark, key=[key for key, _ in lookups], time=[time for _, time in lookups]
    )
    result_df = RuleHistory(
        make_df(spark, changelog), "key", busy_above
    ).with_active_since(lookups_df, "time")
    assert_same_rows(
        result_df.select("key", "time", result_df["active_since"].isNotNull()),
        [
            (key, time, key in brute_force.active_keys(changelog, time))
            for key, time in lookups
        ],
    )


@pytest.mark.parametrize("fold_every", [1, 2, 10])
def test_late_record_does_not_overwrite_newer_value_or_tombstone(
    spark, tmp_path, fold_every
):
    table = rule_table(spark, str(tmp_path), fold_every)
    table.merge(
        0,
        make_df(
            spark,
            [make_log_record(1, "gone", "true"), make_log_record(8, "kept", "false")],
        ),
    )
    table.merge(1, make_df(spark, [make_log_record(9, "gone", None)]))
    table.merge(
        2,
        make_df(
            spark,
            [make_log_record(2, "gone", "true"), make_log_record(3, "kept", "true")],
        ),
    )
    stored_rules = dict(
        collect_tuples(table.read().select("record_key", "record_value"))
    )
    assert stored_rules == {"gone": None, "kept": "false"}
