"""End-to-end tests for the moderation jobs, based on the acceptance examples.

All other users and messages are synthetic.
"""

from functools import partial
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from chatwarden.operators.records import decode_messages
from chatwarden.plans import message_logs, moderation, repair, stored_messages
from chatwarden.sources import topics
from chatwarden.sources.inputs import read_log
from chatwarden.sources.layout import TableFiles
from chatwarden.sources.outputs import replace_tables
from chatwarden.sources.schemas import CHAT_MESSAGES
from chatwarden.streaming.live_rules import LiveRules
from chatwarden.streaming.moderation import (
    ModerationOutput,
    start_forwarding,
    start_moderation,
    start_ordered_delivery,
)
from chatwarden.streaming.rule_stores import start_rule_stores
from tests.support.failures import crash_after_writing, crash_at_rename
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    make_chat_message,
    make_df,
    make_raw_message,
    make_log_record,
    make_active_rules,
    collect_tuples,
)

FIRST_MESSAGES = [
    make_raw_message(1, "charlie", "alice", "Привет, Alice! Как дела?"),
    make_raw_message(2, "bob", "alice", "спам"),
    make_raw_message(3, "charlie", "alice", "Это не спам и не реклама!"),
    make_raw_message(4, "dave", "charlie", None),
]
FIRST_DELIVERIES = [
    ("m1", "Привет, Alice! Как дела?"),
    ("m3", "Это не **** и не *******!"),
]
LATER_BAN = make_log_record(10, "привет", "true", at(minutes=5))
LATER_MESSAGE = make_raw_message(5, "charlie", "alice", "Привет снова!", at(minutes=5))
UNUSABLE_RECORDS = [
    make_log_record(6, "k", None),
    make_log_record(7, "k", "{"),
    make_raw_message(8, "eve", "alice", None),
]


@pytest.fixture
def site(tmp_path):
    paths = SimpleNamespace(
        messages=add_file(tmp_path / "messages", FIRST_MESSAGES),
        blocks=add_file(
            tmp_path / "blocks", make_active_rules("alice:bob", "charlie:dave")
        ),
        words=add_file(
            tmp_path / "words", make_active_rules("спам", "реклама", "плохое")
        ),
        output=str(tmp_path / "output"),
        progress=str(tmp_path / "progress"),
    )
    paths.locations = [paths.messages, paths.blocks, paths.words, paths.output]
    return paths


def read_output_table(spark, paths, table_name, *columns):
    return spark.read.parquet(f"{paths.output}/{table_name}").select(*columns)


def read_streamed_texts(spark, paths):
    delivered_df = ModerationOutput(spark, paths.output).delivered.read()
    return decode_messages(delivered_df).select("message_id", "message_text")


def test_stream_applies_new_ban_only_to_later_messages(spark, site):
    query = start_moderation(
        spark, *site.locations, site.progress, interval="0 seconds"
    )
    try:
        query.processAllAvailable()
        add_file(site.words, [LATER_BAN])
        add_file(site.blocks, [make_log_record(10, "alice:bob", None)])
        add_file(
            site.messages, [LATER_MESSAGE, make_raw_message(9, "bob", "alice", "ok")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    later_deliveries = [("m5", "****** снова!"), ("m9", "ok")]
    assert_same_rows(
        read_streamed_texts(spark, site), FIRST_DELIVERIES + later_deliveries
    )


@pytest.mark.parametrize("last_written", ["_verdicts", "delivered"])
def test_batch_retry_after_crash_preserves_verdicts_without_duplicates(
    spark, site, last_written
):
    add_file(site.messages, UNUSABLE_RECORDS)
    with crash_after_writing(last_written):
        start_moderation(spark, *site.locations, site.progress).awaitTermination()
    add_file(site.words, [LATER_BAN])
    add_file(site.messages, [LATER_MESSAGE])
    start_moderation(spark, *site.locations, site.progress).awaitTermination()

    assert_same_rows(
        read_streamed_texts(spark, site), [*FIRST_DELIVERIES, ("m5", "****** снова!")]
    )
    assert_same_rows(
        read_output_table(spark, site, "audit", "message_id"), [("m3",), ("m5",)]
    )
    quarantine_df = read_output_table(spark, site, "quarantine", "log_offset", "reason")
    assert_same_rows(quarantine_df, [(7, "malformed"), (8, "no_text")])


@pytest.mark.parametrize("large_blocklist_bytes", [0, 10**9])
def test_live_rules_accept_rule_tables_in_place_of_changelogs(
    spark, site, large_blocklist_bytes
):
    for changes in ([], [make_log_record(10, "alice:bob", None)]):
        add_file(site.blocks, changes)
        start_rule_stores(spark, *site.locations[1:], site.progress).awaitTermination()
    table_paths = [f"{site.output}/block_log", f"{site.output}/word_log"]
    messages_df = decode_messages(make_df(spark, FIRST_MESSAGES))
    with LiveRules(spark, *table_paths, large_blocklist_bytes).judge(
        messages_df
    ) as verdicts_df:
        outcomes = dict(collect_tuples(verdicts_df.select("log_offset", "outcome")))
    assert outcomes == {1: "clean", 2: "masked", 3: "masked", 4: "blocked"}


def test_quarantined_messages_are_repaired_and_then_delivered(spark, site):
    payloads = [
        '[{"text":"a,}","timestamp":1772409600250,}]',
        r'{"text":"\"timestamp\":1772409600250}","timestamp":"2026-03-02T00:00:00"}',
        '[{"text":"one"},{"text":"two"}]',
        '{"text":"cut off',
    ]
    add_file(
        site.messages,
        [make_log_record(20 + n, "k", payload) for n, payload in enumerate(payloads)],
    )
    moderation.backfill(spark, *site.locations)
    repaired_df = repair.repair_messages(
        spark, f"{site.output}/quarantine", site.output
    )

    assert dict(collect_tuples(repaired_df.select("log_offset", "repairs"))) == {
        20: "wrapped_in_array,trailing_comma,epoch_milliseconds",
        21: "missing_utc_zone",
    }
    assert_same_rows(
        read_output_table(spark, site, "beyond_repair", "record_value"),
        list(zip(payloads[2:])),
    )
    reprocessed_df = moderation.backfill(
        spark, f"{site.output}/repaired", *site.locations[1:]
    )
    assert_same_rows(
        reprocessed_df.select("message_text", "sent_at"),
        [("a,}", at(milliseconds=250)), ('"timestamp":1772409600250}', at())],
    )


def test_backfill_rerun_overwrites_all_output_tables(spark, site):
    add_file(site.messages, UNUSABLE_RECORDS)
    moderation.backfill(spark, *site.locations)
    add_file(site.words, [LATER_BAN])
    moderation.backfill(spark, *site.locations)

    expected = [("m1", "******, Alice! Как дела?"), FIRST_DELIVERIES[1]]
    assert_same_rows(
        read_output_table(spark, site, "delivered", "message_id", "message_text"),
        expected,
    )
    assert_same_rows(
        read_output_table(spark, site, "audit", "message_id", "masked_text"), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{site.output}/quarantine"),
        [(*UNUSABLE_RECORDS[1], "malformed"), (*UNUSABLE_RECORDS[2], "no_text")],
    )
    summary = dict(collect_tuples(read_output_table(spark, site, "summary", "*")))
    assert summary == {
        "masked": 2,
        "blocked": 2,
        "empty": 1,
        "malformed": 1,
        "no_text": 1,
    }


def test_ingest_and_block_filter_quarantine_malformed_records_unchanged(spark, site):
    add_file(site.messages, UNUSABLE_RECORDS)
    for run_job in (
        partial(message_logs.ingest_messages, spark, site.messages),
        partial(message_logs.filter_blocked, spark, site.messages, site.blocks),
    ):
        run_job(site.output)
        assert_same_rows(
            read_output_table(spark, site, "quarantine", "*"),
            [(*UNUSABLE_RECORDS[1], "malformed")],
        )


def test_replay_matches_streaming_output(spark, site):
    add_file(site.words, [LATER_BAN])
    add_file(site.messages, [LATER_MESSAGE])
    moderation.replay(spark, *site.locations)
    delivered_df = read_output_table(
        spark, site, "delivered", "message_id", "message_text"
    )
    assert_same_rows(delivered_df, [*FIRST_DELIVERIES, ("m5", "****** снова!")])


def test_strict_mode_fails_at_same_offset_until_log_is_repaired(spark, site, tmp_path):
    message_after_error = make_raw_message(9, "eve", "alice", "hi")
    add_file(site.messages, [*UNUSABLE_RECORDS, message_after_error])
    for _ in range(2):
        with pytest.raises(moderation.ModerationStopped, match="offset 7: malformed"):
            moderation.moderate_until_error(spark, *site.locations)
        assert_same_rows(
            read_output_table(spark, site, "delivered", "log_offset"), [(1,), (3,)]
        )
    repaired_path = add_file(
        tmp_path / "repaired", [*FIRST_MESSAGES, message_after_error]
    )
    moderation.moderate_until_error(spark, repaired_path, *site.locations[1:])
    assert_same_rows(
        read_output_table(spark, site, "delivered", "log_offset"), [(1,), (3,), (9,)]
    )


def test_published_messages_are_valid_moderation_input(spark, site, tmp_path):
    stored_path = add_file(
        tmp_path / "stored",
        [make_chat_message(1, "eve", "ann", '"спам"\n')],
        CHAT_MESSAGES,
    )
    message_logs.publish_messages(spark, stored_path, str(tmp_path))
    delivered_df = moderation.backfill(
        spark, str(tmp_path / "message_log"), *site.locations[1:]
    )
    assert_same_rows(
        delivered_df.select("record_key", "message_text"), [("eve", '"****"\n')]
    )


def test_remoderation_converges_on_current_rules(spark, site, tmp_path):
    messages = [
        make_chat_message(1, "bob", "alice", "hi"),
        make_chat_message(2, "eve", "alice", "hi"),
        make_chat_message(3, "ann", "alice", "спам"),
        make_chat_message(4, "ann", "alice", "hi"),
    ]
    locations = [
        add_file(tmp_path / "stored", messages, CHAT_MESSAGES),
        *site.locations[1:],
    ]
    stored_messages.deliver_as_stamped(spark, *locations)
    add_file(
        site.blocks,
        [
            make_log_record(8, "alice:bob", "false"),
            make_log_record(9, "alice:eve", "true"),
        ],
    )
    add_file(site.words, [make_log_record(9, "спам", None)])

    with crash_at_rename(2):
        replace_tables(
            site.output, delivered=read_output_table(spark, site, "delivered", "*")
        )
    changes_df = stored_messages.remoderate(spark, *locations).select(
        "message_no", "change_kind"
    )
    assert dict(collect_tuples(changes_df)) == {1: "insert", 2: "delete", 3: "update"}
    assert stored_messages.remoderate(spark, *locations).collect() == []
    assert_same_rows(
        read_output_table(spark, site, "delivered", "*"), [messages[0], *messages[2:]]
    )


def test_inbox_upsert_is_idempotent(spark, site, tmp_path):
    messages = [
        make_chat_message(1, "eve", "ann", "спам", at(days=1)),
        make_chat_message(2, "eve", "ann", "late"),
    ]
    stored_path = add_file(tmp_path / "stored", messages, CHAT_MESSAGES)
    for _ in range(2):
        stored_messages.upsert_inbox(
            spark, stored_path, *site.locations[1:], load=20260302
        )
    inbox_df = stored_messages.Inbox(spark, site.output).read()
    assert_same_rows(inbox_df, [("ann", "eve", 2, 1, at(days=1), "****")])


def test_rules_in_subfolders_are_applied(spark, site, tmp_path):
    add_file(tmp_path / "b" / "2026-03", make_active_rules("alice:bob", "charlie:dave"))
    add_file(tmp_path / "w" / "2026-03", make_active_rules("спам", "реклама"))
    rule_paths = [str(tmp_path / name) for name in "bw"]
    delivered_df = moderation.backfill(spark, site.messages, *rule_paths, site.output)
    assert_same_rows(
        delivered_df.select("message_id", "message_text"), FIRST_DELIVERIES
    )


def test_strict_mode_rejects_multi_partition_log(spark, site):
    add_file(site.messages, [make_log_record(0, "k", "{}", partition=1)])
    with pytest.raises(ValueError, match="more than one partition"):
        moderation.moderate_until_error(spark, *site.locations)


def test_rules_load_incrementally_and_rebuild_index_only_on_word_changes(spark, site):
    rules = LiveRules(spark, site.blocks, site.words)
    word_lists = []
    messages_df = decode_messages(make_df(spark, FIRST_MESSAGES[:2]))

    def capture_word_list_and_judge(current_rules, batch_df):
        word_lists.append(current_rules.words)
        return current_rules.judge(batch_df)

    def run_batch():
        with patch.object(
            TableFiles, "read", autospec=True, side_effect=TableFiles.read
        ) as read_spy:
            with rules.judge(messages_df, capture_word_list_and_judge) as verdicts_df:
                assert not any(site.blocks in file for file in verdicts_df.inputFiles())
                outcomes = [
                    row.outcome for row in verdicts_df.orderBy("log_offset").collect()
                ]
        return sum(len(call.args[1]) for call in read_spy.call_args_list), outcomes

    assert run_batch() == (2, ["clean", "blocked"])
    assert run_batch() == (0, ["clean", "blocked"])
    add_file(site.blocks, [make_log_record(10, "alice:bob", None)])
    assert run_batch() == (1, ["clean", "masked"])
    add_file(site.words, [LATER_BAN])
    assert run_batch() == (1, ["masked", "masked"])
    assert [word_list is word_lists[0] for word_list in word_lists] == [
        True,
        True,
        True,
        False,
    ]


def test_ordered_delivery_resumes_at_next_offset_after_crash(spark, site, tmp_path):
    destination = add_file(
        tmp_path / "destination", [make_log_record(41, "earlier", "{}")]
    )
    locations = [*site.locations[:3], destination, site.output, site.progress]
    with crash_after_writing("delivered"):
        start_ordered_delivery(spark, *locations).awaitTermination()
    add_file(
        site.messages,
        [
            make_raw_message(2**40, "zoe", "al", "b"),
            make_raw_message(9, "al", "jo", "a"),
        ],
    )
    start_ordered_delivery(spark, *locations).awaitTermination()
    expected_keys = ["earlier", "charlie", "charlie", "al", "zoe"]
    actual_df = read_log(spark, destination).select("log_offset", "record_key")
    assert_same_rows(actual_df, list(enumerate(expected_keys, 41)))


def test_kafka_sink_receives_each_partition_in_offset_order(spark, site, tmp_path):
    # The broker address is a placeholder; nothing is sent to it.
    topic = "kafka://broker.example:9092/delivered"
    sent_batches = []
    for file_index in range(3):
        add_file(
            site.messages,
            [
                make_raw_message(n, "al", "jo", "a")
                for n in range(90 - file_index, 9, -3)
            ],
        )
    with patch.object(topics, "send", lambda df, _: sent_batches.append(df.collect())):
        for _ in range(2):
            locations = [*site.locations[:3], topic, site.output, site.progress]
            start_ordered_delivery(spark, *locations).awaitTermination()
        start_forwarding(
            spark, site.messages, topic, str(tmp_path / "sent")
        ).awaitTermination()
    delivered_offsets, forwarded_offsets = (
        [int(row.headers[0].value) for row in batch] for batch in sent_batches
    )
    assert delivered_offsets == list(range(83)) and forwarded_offsets == [
        1,
        2,
        3,
        4,
        *range(10, 91),
    ]
    assert [row.value.split('"')[3] for row in sent_batches[0]] == [
        f"m{n}" for n in (1, 3, *range(10, 91))
    ]
