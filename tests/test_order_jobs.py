"""Tests for publishing and consuming orders. All orders and corrupt records are synthetic."""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest

from chatwarden.expected import load_expected_sql
from chatwarden.operators.offsets import prune_consumed_offsets
from chatwarden.operators.publishing import Destination
from chatwarden.plans import batch_reader, order_commits, orders
from chatwarden.sources.inputs import Dataset, read_log
from chatwarden.sources.schemas import ORDER_COMMITS, ORDER_OUTBOX
from chatwarden.streaming.orders import (
    READERS,
    audit_table,
    read_stored_orders,
    order_batch_reader_stream,
    start_order_audit,
    start_order_flow,
)
from chatwarden.streaming.outbox_relay import order_outbox_relay, start_outbox_relay
from tests.support.failures import crash_after_writing
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    make_df_from_columns,
    make_df,
    order_id,
    query_files,
    make_raw_order,
    make_log_record,
    collect_tuples,
    write_dataset,
)


def is_valid_uuid(value):
    return bool(
        re.fullmatch(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value or "")
    )


def parse_order(value):
    order_id, username, epoch_seconds = json.loads(value, parse_float=Decimal).values()
    if epoch_seconds is None:
        return order_id, username, None
    since_epoch = timedelta(microseconds=int(epoch_seconds * 10**6))
    return order_id, username, datetime.fromtimestamp(0, UTC) + since_epoch


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_every_order_is_published_losslessly_or_rejected(
    spark, request, tmp_path, data
):
    dataset = Dataset(spark, request.getfixturevalue(data))
    outbox_rows = collect_tuples(dataset.read("order_outbox"))
    log_records = collect_tuples(
        orders.publish_orders(
            spark, dataset.path("order_outbox"), str(tmp_path), load=0
        )
    )

    valid_orders = [
        (row[0].lower(), *row[1:]) for row in outbox_rows if is_valid_uuid(row[0])
    ]
    assert Counter(parse_order(value) for _, _, _, value, _ in log_records) == Counter(
        valid_orders
    )
    assert all(key == parse_order(value)[0] for _, _, key, value, _ in log_records)
    rejected_df = orders.OrderPublisher(spark, str(tmp_path)).rejected.read()
    assert_same_rows(
        rejected_df, [row for row in outbox_rows if not is_valid_uuid(row[0])]
    )


def test_partitioning_is_consistent_per_key_and_balanced(spark, sample_data):
    assignments = {
        (key, partition)
        for key, _, partition in collect_tuples(
            orders.order_publish(spark, sample_data)
        )
    }
    partition_sizes = Counter(partition for _, partition in assignments)
    assert len(assignments) == len(dict(assignments))
    assert set(partition_sizes) == {0, 1, 2} and min(
        partition_sizes.values()
    ) > 0.28 * len(assignments)


def test_offsets_are_contiguous_across_loads_and_visible_to_running_consumer(
    spark, tmp_path
):
    log_path = tmp_path / "order_log"
    audit_path = str(tmp_path / "audit")
    log_path.mkdir()
    audit_query = start_order_audit(
        spark, str(log_path), audit_path, str(tmp_path / "progress"), "0 seconds"
    )
    try:
        for load_id, order_numbers in enumerate([range(20), [], [20], range(21, 40)]):
            rows = [(order_id(n), str(load_id), at()) for n in order_numbers]
            outbox_path = add_file(tmp_path / f"outbox-{load_id}", rows, ORDER_OUTBOX)
            orders.publish_orders(spark, outbox_path, str(tmp_path), load_id)
        audit_query.processAllAvailable()
    finally:
        audit_query.stop()
    orders_df = orders.ingest_orders(spark, str(log_path), str(tmp_path))
    sorted_rows = sorted(
        collect_tuples(orders_df.select("log_partition", "log_offset", "username"))
    )
    for partition in range(3):
        offsets, load_ids = zip(
            *(row[1:] for row in sorted_rows if row[0] == partition), strict=True
        )
        assert offsets == tuple(range(len(offsets))) and list(load_ids) == sorted(
            load_ids
        )
    audit_df = (
        audit_table(spark, audit_path).read().select("log_partition", "log_offset")
    )
    assert len(sorted_rows) == 40
    assert_same_rows(audit_df, [row[:2] for row in sorted_rows])


def test_every_log_record_is_ingested_or_quarantined(spark, tmp_path):
    empty = make_log_record(1, "k", None)
    malformed = make_log_record(2, "k", '{"id":"7"}')
    log_path = add_file(tmp_path / "log", [make_raw_order(0, 1), empty, malformed])
    assert orders.ingest_orders(spark, log_path, str(tmp_path)).count() == 1
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine_df, [(*empty, "empty"), (*malformed, "malformed")])


def test_batches_are_deterministic_across_stop_and_crash(spark, awkward_data, tmp_path):
    locations = [Dataset(spark, awkward_data).path("order_log"), str(tmp_path)]
    assert (
        batch_reader.read_order_batches(spark, *locations, max_batches=1).count() == 3
    )
    with crash_after_writing("records"):
        batch_reader.read_order_batches(spark, *locations, max_batches=2)
    reader = batch_reader.BatchReader(spark, str(tmp_path))
    assert reader.progress.read().count() == 3

    batches_df = batch_reader.read_order_batches(spark, *locations)
    assert_same_rows(
        batches_df, query_files(awkward_data, load_expected_sql()["order_batches"])
    )
    assert_same_rows(
        reader.records.read().select("log_partition", "log_offset"),
        query_files(awkward_data, "SELECT log_partition, log_offset FROM order_log"),
    )


def test_resumed_consumers_commit_past_malformed_records_and_read_incrementally(
    spark, tmp_path
):
    log_path = add_file(
        tmp_path / "log",
        [make_raw_order(0, 0), make_raw_order(1, 1), make_log_record(2, None, "{")],
    )
    rewound_commits = [(1, "reader", 0, 3, at()), (2, "reader", 0, 1, at())]
    locations = [
        log_path,
        add_file(tmp_path / "saved", rewound_commits, ORDER_COMMITS),
        str(tmp_path / "out"),
    ]

    def resume():
        return order_commits.resume_readers(spark, *locations).select(
            "log_offset", "status"
        )

    assert_same_rows(resume(), [(1, "valid"), (2, "malformed")])
    assert_same_rows(resume(), [])
    add_file(log_path, [make_raw_order(3, 3)])
    assert_same_rows(resume(), [(3, "valid")])


def test_order_upsert_is_idempotent(spark, tmp_path):
    order_versions = [make_raw_order(0, 1, "ann"), make_raw_order(1, 1, "bob")]
    log_path = add_file(
        tmp_path / "log",
        [
            *order_versions,
            make_log_record(2, order_id(1), None),
            make_log_record(3, None, "{}"),
        ],
    )
    for _ in range(2):
        orders.upsert_orders(spark, log_path, str(tmp_path), load=0)
    table = orders.OrderTable(spark, str(tmp_path))
    assert_same_rows(table.read(), [(order_id(1), "bob", at(), 2, at(), at())])
    assert_same_rows(table.quarantine.read().select("reason"), [("empty",), ("no_id",)])


def test_stopping_one_consumer_does_not_affect_others(spark, tmp_path):
    outbox_path = add_file(
        tmp_path / "outbox", [(order_id(1), "ann", at())], ORDER_OUTBOX
    )
    locations = [outbox_path, str(tmp_path / "output"), str(tmp_path / "progress")]

    def read_usernames_per_consumer():
        consumer_dfs = [
            read_stored_orders(spark, locations[1], reader) for reader in READERS
        ]
        return [sorted(collect_tuples(df.select("username"))) for df in consumer_dfs]

    producer, single_record_consumer, batch_consumer = start_order_flow(
        spark, *locations, interval="0 seconds"
    )
    try:
        for query in (producer, single_record_consumer, batch_consumer):
            query.processAllAvailable()
        batch_consumer.stop()
        add_file(outbox_path, [(order_id(2), "bob", at())], ORDER_OUTBOX)
        for query in (producer, single_record_consumer):
            query.processAllAvailable()
    finally:
        for query in (producer, single_record_consumer, batch_consumer):
            query.stop()
    assert read_usernames_per_consumer() == [[("ann",), ("bob",)], [("ann",)]]
    for query in start_order_flow(spark, *locations):
        query.awaitTermination()
    assert read_usernames_per_consumer() == [[("ann",), ("bob",)]] * 2


def test_lag_and_resume_support_many_consumer_groups(spark, tmp_path):
    commits = [(n, f"group {n}", 0, n % 3, at()) for n in range(10_001)]
    log_records = [
        make_raw_order(0, 0),
        make_raw_order(1, 1),
        make_raw_order(0, 2, partition=1),
    ]
    data_dir = write_dataset(tmp_path, order_log=log_records, order_commits=commits)
    grouped_lag = order_commits.order_reader_lag(spark, data_dir).groupBy(
        "log_partition", "n_pending"
    )
    assert_same_rows(
        grouped_lag.count(), [(0, 2, 3334), (0, 1, 3334), (0, 0, 3333), (1, 1, 10_001)]
    )
    assert order_commits.order_resume(spark, data_dir).count() == 3 * 3334 + 10_001


def test_offset_pruning_keeps_unconsumed_records_across_many_partitions(spark):
    partitions = [n for n in range(700) if n != 300]
    offsets_df = make_df_from_columns(
        spark, log_partition=partitions, next_offset=partitions
    )
    log_records = [
        make_log_record(n + delta, "k", None, partition=n)
        for n in range(700)
        for delta in (-9, 0)
    ]
    remaining_offsets = collect_tuples(
        prune_consumed_offsets(make_df(spark, log_records), offsets_df).select(
            "log_partition", "log_offset"
        )
    )
    assert {(n, n) for n in range(700)} | {(300, 291)} <= set(
        remaining_offsets
    ) and len(remaining_offsets) < 710


def test_relay_appends_exactly_the_unpublished_orders(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    published_ids = query_files(awkward_data, load_expected_sql()["order_ingest"])[
        "order_id"
    ].to_pylist()
    valid_orders = [
        (r[0].lower(), *r[1:])
        for r in collect_tuples(dataset.read("order_outbox"))
        if is_valid_uuid(r[0])
    ]
    appended_rows = order_outbox_relay(spark, awkward_data).collect()
    unpublished_orders = Counter(
        row for row in valid_orders if row[0] not in published_ids
    )
    assert (
        Counter(parse_order(row.record_value) for row in appended_rows)
        == unpublished_orders
    )
    assert 0 < unpublished_orders.total() < len(valid_orders)
    max_offsets_df = (
        dataset.read("order_log").groupBy("log_partition").max("log_offset")
    )
    for partition, max_offset in max_offsets_df.collect():
        offsets = sorted(
            row.log_offset for row in appended_rows if row.log_partition == partition
        )
        assert offsets == list(range(max_offset + 1, max_offset + 1 + len(offsets)))


def test_relay_restart_is_idempotent_but_republishes_resubmitted_order(spark, tmp_path):
    published_order, new_order = ((order_id(n).upper(), "ann", at()) for n in (1, 2))
    outbox_path = add_file(
        tmp_path / "outbox",
        [published_order, new_order, ("cut", "ann", at())],
        ORDER_OUTBOX,
    )
    log_path = add_file(tmp_path / "log", [make_raw_order(7, 1, partition=4)])
    locations = [
        outbox_path,
        log_path,
        str(tmp_path / "output"),
        str(tmp_path / "progress"),
    ]
    with crash_after_writing(Destination(spark, log_path, locations[2]).appended.path):
        start_outbox_relay(spark, *locations).awaitTermination()
    add_file(outbox_path, [new_order], ORDER_OUTBOX)
    start_outbox_relay(spark, *locations).awaitTermination()
    actual_df = read_log(spark, log_path).select(
        "log_partition", "log_offset", "record_key"
    )
    assert_same_rows(
        actual_df, [(4, 7, order_id(1)), (4, 8, order_id(2)), (4, 9, order_id(2))]
    )
    assert spark.read.parquet(f"{locations[2]}/rejected").count() == 1


def test_streamed_batches_are_sequential_and_respect_batch_size(spark, awkward_data):
    rows = sorted(
        order_batch_reader_stream(spark, awkward_data, batch_size=4).collect()
    )
    expected_statuses = query_files(
        awkward_data, load_expected_sql()["order_audit_stream"]
    )
    assert_same_rows(
        expected_statuses.drop_columns("audit_line"), [tuple(row[:3]) for row in rows]
    )
    for _, partition_rows in groupby(rows, lambda row: row.log_partition):
        batches = [
            list(batch)
            for _, batch in groupby(partition_rows, lambda row: row.batch_no)
        ]
        for batch_no, batch in enumerate(batches):
            assert {row[-3:] for row in batch} == {
                (batch_no, len(batch), batch[-1].log_offset + 1)
            }
        assert (
            max(map(len, batches)) <= 4
            and sum(len(batch) < 4 for batch in batches) <= 3
        )
