"""Tests for reports against hand-computed results, using synthetic rows with ties and exact time boundaries."""

from math import log

import pytest

from chatwarden.catalog import QUERIES
from chatwarden.plans.compaction import compact_rule_logs
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    make_chat_message,
    order_id,
    make_raw_message,
    make_raw_order,
    make_log_record,
    make_active_rules,
    write_dataset,
)

TEXT = "ten chars!"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_dataset(tmp_path, **tables)
    )


def test_block_evasion(run):
    messages = [
        make_chat_message(1, "bob", "ann", TEXT),
        make_chat_message(2, "rob", "ann", TEXT),
        make_chat_message(3, "same instant", "ann", TEXT),
        make_chat_message(4, "just in time", "ann", TEXT, at(hours=24)),
        make_chat_message(5, "too late", "ann", TEXT, at(hours=24, microseconds=1)),
        make_chat_message(6, "rob", "ann", TEXT, at(hours=2)),
        make_chat_message(7, "bob", "ann", "too short"),
        make_chat_message(8, "eve", "ann", "too short", at(hours=1)),
    ]
    blocks = [
        *make_active_rules("ann:bob", "ann:rob"),
        make_log_record(5, "ann:rob", None, at(hours=1)),
    ]
    assert_same_rows(
        run("block_evasion", chat_messages=messages, block_log=blocks),
        [(4, "just in time", "ann", 2, "rob"), (6, "rob", "ann", 1, "bob")],
    )


def test_block_triggers(run):
    messages = [
        make_chat_message(1, "bob", "ann", "hi"),
        make_chat_message(2, "bob", "ann", "bad"),
        make_chat_message(3, "bob", "ann", "as the block starts", at(seconds=5)),
    ]
    blocks = [
        make_log_record(n, key, "true", at(seconds=5))
        for n, key in enumerate(["ann:bob", "bob:ann"])
    ]
    assert_same_rows(
        run(
            "block_triggers",
            chat_messages=messages,
            block_log=blocks,
            word_log=make_active_rules("bad"),
        ),
        [
            ("ann:bob", at(seconds=5), 2, "bad", "masked", 5_000_000),
            ("bob:ann", at(seconds=5), None, None, None, None),
        ],
    )


def test_block_races(run):
    deltas_us = [-1_000_001, -1_000_000, 0, 999_999, 1_000_000]
    messages = [
        make_chat_message(n, "bob", "ann", None, at(microseconds=delta))
        for n, delta in enumerate(deltas_us)
    ]
    assert_same_rows(
        run(
            "block_races",
            chat_messages=messages,
            block_log=make_active_rules("ann:bob"),
        ).drop("pair_key"),
        [(1, False, False, True), (2, False, True, True), (3, False, True, True)],
    )


def test_repeat_offenders(run):
    hours_by_sender = {
        "tied": [1, 1, 1, 1, 99],
        "spread": [0, 12, 24],
        "close": [0, 12, 23],
        "bob": [1] * 3,
    }
    events = [
        (sender, at(hours=hour))
        for sender, hours in hours_by_sender.items()
        for hour in hours
    ]
    messages = [
        make_chat_message(n, sender, "ann", "bad", timestamp)
        for n, (sender, timestamp) in enumerate(events)
    ]
    rules = {
        "word_log": make_active_rules("bad"),
        "block_log": make_active_rules("ann:bob"),
    }
    assert_same_rows(
        run("repeat_offenders", chat_messages=messages, **rules),
        [("tied", 5, 4, at(hours=1)), ("close", 3, 3, at(hours=23))],
    )


def test_word_ban_effect(run):
    events = [
        ("bad", at(days=-7, microseconds=-1)),
        ("BAD bad", at(days=-7)),
        ("badge", at(microseconds=-1)),
        ("bad", at()),
        (None, at()),
        ("bad", at(days=7, microseconds=-1)),
        ("bad", at(days=7)),
    ]
    messages = [
        make_chat_message(n, "bob", "ann", *row) for n, row in enumerate(events)
    ]
    word_rules = [
        *make_active_rules("bad", "unused"),
        make_log_record(9, "bad", "false", at(days=1)),
    ]
    assert_same_rows(
        run("word_ban_effect", chat_messages=messages, word_log=word_rules),
        [("bad", at(), 1, 2, 2, 2), ("unused", at(), 0, 0, 2, 2)],
    )


ORDERS = [make_raw_order(offset, offset) for offset in (0, 4, 5, 9)]
COMMITS = [
    (n, "g", 0, offset, at(seconds=n - 2)) for n, offset in enumerate([5, 1, 9, 9], 1)
]


def test_order_commit_delay(run):
    assert_same_rows(
        run("order_commit_delay", order_log=ORDERS, order_commits=COMMITS * 2).drop(
            "reader_group"
        ),
        [
            (0, 0, 1, -1_000_000),
            (0, 4, 1, -1_000_000),
            (0, 5, 3, 1_000_000),
            (0, 9, None, None),
        ],
    )


def test_order_commit_rewinds(run):
    rewinds_df = run(
        "order_commit_rewinds", order_log=ORDERS, order_commits=COMMITS * 2
    )
    assert_same_rows(rewinds_df, [("g", 0, 2, at(), 5, 1, 1)])


def test_pile_on_targets(run):
    events = [("a", "ann", "hi", at(microseconds=-1)), ("a", "ann", "bad", at())]
    events += [
        (sender, recipient, "bad", at())
        for sender in "abc"
        for recipient in ("ann", "desk")
    ]
    events += [
        (sender, recipient, "hi", at())
        for sender in "def"
        for recipient in ("ann", "desk")
    ]
    events += [("g", "desk", "hi", at()), ("ann", "ann", "hi", at())]
    messages = [make_chat_message(n, *row) for n, row in enumerate(events)]
    targets_df = run(
        "pile_on_targets", chat_messages=messages, word_log=make_active_rules("bad")
    )
    assert_same_rows(targets_df, [("ann", at().date(), 6, 3, 2, 4)])


def test_record_key_audit(run):
    payload = make_raw_message(0, "bob", "ann", "hi")[3]
    messages = [
        make_log_record(n, key, payload) for n, key in enumerate(["bob", "Bob", None])
    ]
    orders = [
        make_raw_order(0, 1),
        make_log_record(1, order_id(2), make_raw_order(0, 1)[3]),
        make_log_record(2, None, "{"),
    ]
    assert_same_rows(
        run("record_key_audit", message_log=messages, order_log=orders),
        [("message_log", at().date(), 3, 1, 1), ("order_log", at().date(), 2, 0, 1)],
    )


def test_sender_profile_features(run):
    events = (
        [("bob", "ann", "bad")] * 2
        + [("bob", "eve", "bad")] * 3
        + [("bob", None, "hi")] * 5
    )
    messages = [
        make_chat_message(n, *row)
        for n, row in enumerate(events + [("quiet", "ann", "hi")] * 9)
    ]
    rules = {
        "word_log": make_active_rules("bad"),
        "block_log": make_active_rules("ann:bob"),
    }
    (profile,) = run("sender_profiles", chat_messages=messages, **rules).collect()
    assert profile[:5] == pytest.approx(("bob", log(10), log(3), 0.2, 0.3))


def test_block_risk_counts_messages_before_cutoff(run):
    cutoff = {"days": 14}
    events = [
        ("bob", at()),
        ("bob", at(**cutoff, microseconds=-1)),
        ("bob", at(**cutoff)),
        (None, at()),
    ]
    messages = [
        make_chat_message(n, sender, "ann", None, timestamp)
        for n, (sender, timestamp) in enumerate(events)
    ]
    risks_df = run(
        "block_risk_model",
        chat_messages=[*messages, make_chat_message(9, "new", "ann", "", at(**cutoff))],
    )
    assert_same_rows(risks_df.drop("risk"), [("bob", 2)])


def test_rule_log_compaction(spark, tmp_path):
    retained_rows = [
        make_log_record(2, "old", "false", at(days=-3)),
        make_log_record(5, "late", "true", at(days=1)),
        make_log_record(6, "late", None, at()),
        make_log_record(7, "recent", None, at(microseconds=1)),
    ]
    dropped_rows = [
        make_log_record(1, "old", "true"),
        make_log_record(3, "gone", "true"),
        make_log_record(4, "gone", None),
    ]
    source_path = add_file(
        tmp_path / "log",
        [*retained_rows, *dropped_rows, make_log_record(9, None, "true", at(days=7))],
    )
    compacted_df = compact_rule_logs(
        spark, source_path, source_path, str(tmp_path / "once")
    )
    assert_same_rows(
        compacted_df,
        [(name, *row) for name in ("block_log", "word_log") for row in retained_rows],
    )
    compacted_paths = [
        str(tmp_path / "once" / name) for name in ("block_log", "word_log")
    ]
    recompacted_df = compact_rule_logs(
        spark, *compacted_paths, str(tmp_path / "twice"), horizon=at().isoformat()
    )
    assert_same_rows(recompacted_df, compacted_df)
