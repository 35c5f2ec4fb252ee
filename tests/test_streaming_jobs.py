"""Stateful streaming results must not depend on micro-batch boundaries, arrival order or restarts."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from chatwarden.expected import load_expected_sql
from chatwarden.sources.inputs import BATCH_SIZE_CONF_KEY, Dataset
from chatwarden.sources.schemas import CHAT_MESSAGES
from chatwarden.streaming import counts, resends, review_queue, sessions, strikes
from chatwarden.streaming.playback import Playback, TrialRun
from tests.support.failures import crash_after_writing
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    make_chat_message,
    query_files,
    make_raw_message,
    make_raw_order,
    make_log_record,
    make_active_rules,
)


@pytest.fixture
def data(spark, awkward_data):
    return Dataset(spark, awkward_data)


@pytest.fixture
def run(spark):
    return TrialRun.named(spark, "test")


def split_out_of_order(dataset, table_name):
    """Split the table into three batches that each span the full time range."""
    df = dataset.read(table_name)
    return Playback(df, F.pmod(F.hash(df.columns[0]), 3), count=3)


def assert_matches_batch_result(result_df, dataset, query_name):
    assert_same_rows(
        result_df, query_files(dataset.root, load_expected_sql()[query_name])
    )


def test_floods_count_each_recipient_once_across_batches(spark, data, run):
    run.play(counts.start_sender_windows, split_out_of_order(data, "chat_messages"))
    floods_df = (
        counts.sender_windows_table(spark, run.output).read().filter("n_messages >= 15")
    )
    assert_matches_batch_result(floods_df, data, "sender_flood_stream")


def test_order_rates_count_each_order_once_across_batches(spark, data, run):
    run.play(counts.start_order_rates, split_out_of_order(data, "order_log"))
    assert_matches_batch_result(
        counts.order_rates_table(spark, run.output).read(), data, "order_rate_stream"
    )


def test_late_messages_merge_into_existing_sessions(spark, data, run):
    messages = split_out_of_order(data, "chat_messages")
    run.play(sessions.start_sessions, messages, *data.paths("block_log", "word_log"))
    sessions_df = sessions.session_table(spark, run.output).read()
    assert_matches_batch_result(sessions_df, data, "chat_sessions_stream")


def test_review_queue_includes_late_rows_from_both_join_sides(spark, data, run):
    inputs = [
        split_out_of_order(data, "chat_messages"),
        split_out_of_order(data, "block_log"),
    ]
    run.play(partial(review_queue.start_review_queue, salts=7), *inputs)
    assert_matches_batch_result(
        spark.read.parquet(run.output), data, "block_after_message_stream"
    )


def test_state_and_counts_recover_from_crash_after_write(spark, run, tmp_path):
    log_path = add_file(tmp_path, [make_raw_order(0, 1), make_raw_order(1, 2)])
    with crash_after_writing("snapshots"):
        run.play(counts.start_order_rates, log_path)
    add_file(log_path, [make_raw_order(2, 2), make_raw_order(3, 3)])
    run.play(counts.start_order_rates, log_path)
    assert_same_rows(
        counts.order_rates_table(spark, run.output).read(), [(at(), 4, 3, 0)]
    )


def test_deduplication_state_recovers_from_crash_after_write(spark, run, tmp_path):
    # The messages are synthetic.
    def make_message(offset, sender):
        return make_raw_message(
            offset, sender, "ann", f"try {offset}", at(weeks=offset), "same id"
        )

    log_path = add_file(
        tmp_path,
        [make_message(2, "bob"), make_message(1, "bob"), make_message(3, None)],
    )
    with crash_after_writing("output"):
        run.play(resends.start_resend_filter, log_path)
    add_file(
        log_path,
        [make_message(4, "bob"), make_message(5, None), make_message(6, "eve")],
    )
    run.play(resends.start_resend_filter, log_path)
    assert_same_rows(
        spark.read.parquet(run.output).select("log_offset"), [(1,), (3,), (6,)]
    )


def test_streak_persists_across_batches_and_alerts_once(spark, run, tmp_path):
    rule_paths = [
        add_file(tmp_path / "blocks", []),
        add_file(tmp_path / "words", make_active_rules("bad")),
    ]
    # The texts are synthetic; each list arrives as one micro-batch.
    batches = [["bad", "bad", "ok"], ["bad", None], ["bad", "bad"], ["bad"]]
    for batch_id, texts in enumerate(batches):
        rows = [
            make_chat_message(10 * batch_id + n, "bob", "ann", text)
            for n, text in enumerate(texts)
        ]
        messages_path = add_file(tmp_path / "messages", rows, CHAT_MESSAGES)
        if batch_id == 2:
            with crash_after_writing("alerts"):
                run.play(strikes.start_strike_alerts, messages_path, *rule_paths)
        run.play(strikes.start_strike_alerts, messages_path, *rule_paths)
    assert_same_rows(
        strikes.strike_alerts_table(spark, run.output).read(), [(21, "bob", 10)]
    )


def test_backlog_is_processed_in_bounded_batches(spark, settings, run, tmp_path):
    settings({BATCH_SIZE_CONF_KEY: "1"})
    for offset in range(3):
        add_file(tmp_path, [make_raw_order(offset, 1)])
    query = counts.start_order_rates(spark, str(tmp_path), run.output, run.progress)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
    assert_same_rows(
        counts.order_rates_table(spark, run.output).read(), [(at(), 3, 1, 0)]
    )


def test_bounded_state_closes_old_windows_and_keeps_their_counts(spark, run, tmp_path):
    start_query = partial(counts.start_sender_windows, keep_state="7 days")
    for days in ([0, 29, 30], [0, 29]):
        rows = [
            make_chat_message(day, "bob", "ann", "made up", at(days=day))
            for day in days
        ]
        run.play(start_query, add_file(tmp_path, rows, CHAT_MESSAGES))
    windows_df = (
        counts.sender_windows_table(spark, run.output)
        .read()
        .drop("sender_id", "window_start")
    )
    assert_same_rows(windows_df, [(1, 1), (2, 1), (1, 1)] * 2)


def test_bounded_state_joins_blocks_only_to_recent_messages(spark, run, tmp_path):
    start_query = partial(review_queue.start_review_queue, keep_state="7 days")
    rows = [
        make_chat_message(day, "bob", "ann", "made up", at(days=day))
        for day in (0, 29, 30)
    ]
    messages_path = add_file(tmp_path / "messages", rows, CHAT_MESSAGES)
    for days in ([30], [0, 29]):
        blocks = [
            make_log_record(day, "ann:bob", "true", at(days=day, seconds=1))
            for day in days
        ]
        run.play(start_query, messages_path, add_file(tmp_path / "blocks", blocks))
    assert_same_rows(
        spark.read.parquet(run.output).select("message_no"), [(29,), (30,)]
    )


def test_rejects_existing_output_with_different_checkpoint(spark, run, tmp_path):
    log_path = add_file(tmp_path / "log", [make_raw_order(0, 1)])
    run.play(counts.start_order_rates, log_path)
    with pytest.raises(FileExistsError, match="not written with progress"):
        counts.start_order_rates(
            spark, log_path, run.output, str(tmp_path / "other-progress")
        )


def test_drops_duplicate_with_lower_offset_in_another_partition(spark, run, tmp_path):
    payload = make_raw_message(0, "bob", "ann", "made up")[3]
    for offset, partition in [(9, 0), (1, 1)]:
        log_path = add_file(
            tmp_path, [make_log_record(offset, "bob", payload, partition=partition)]
        )
        run.play(resends.start_resend_filter, log_path)
    assert_same_rows(spark.read.parquet(run.output).select("log_offset"), [(9,)])
