"""Tests for physical plan properties that affect performance at scale."""

import re
from itertools import permutations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chatwarden.operators.blocking import (
    block_history,
    flag_blocked,
    flag_blocked_when_stamped,
)
from chatwarden.operators.records import decode_messages
from chatwarden.operators.verdicts import Rules, to_delivered_log
from chatwarden.plans import blocks, conduct, networks, stored_messages
from chatwarden.plans.order_commits import ReaderGroups
from chatwarden.sources import scratch
from chatwarden.sources.inputs import Dataset, stream_table
from chatwarden.sources.schemas import CHAT_MESSAGES, ORDER_COMMITS
from chatwarden.streaming.runner import StreamRunner
from tests.support.tables import (
    add_file,
    at,
    make_chat_message,
    make_df,
    make_log_record,
    make_active_rules,
    write_dataset,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_broadcast(settings):
    """Simulate a large cluster by disabling auto-broadcast and lowering the AQE skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def hot_pair_messages(tmp_path):
    """Write synthetic messages to several files, with a third on one hot key (bot to help desk)."""
    for file_index in range(4):
        message_numbers = range(file_index * 6000, (file_index + 1) * 6000)
        rows = [
            make_chat_message(n, f"user{n % 500}" if n % 3 else "bot", "desk", "hi")
            for n in message_numbers
        ]
        add_file(tmp_path / "messages", rows, CHAT_MESSAGES)
    return str(tmp_path / "messages")


def executed_lookup_plan(spark, messages_df):
    """Run the blocklist lookup, aggregate by the join key and return the executed plan.

    With a plain join, grouping by the join key before and after it would prevent skew handling.
    """
    flagged_df = flag_blocked(
        messages_df, make_df(spark, make_active_rules("desk:bot"))
    )
    aggregated_df = flagged_df.groupBy("pair_key").agg(
        F.max("message_no"), F.max("is_blocked")
    )
    aggregated_df.collect()
    return get_executed_plan(aggregated_df)


def test_hot_key_triggers_skew_join(spark, nothing_broadcast, hot_pair_messages):
    assert "skew=true" in executed_lookup_plan(
        spark, spark.read.parquet(hot_pair_messages)
    )


def test_hot_key_stays_distributed_with_no_active_blocks(
    spark, nothing_broadcast, settings, hot_pair_messages
):
    # The log is too large to broadcast, but its post-shuffle result is small enough for AQE to.
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "1k"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    block_log_df = make_df(
        spark,
        [
            make_log_record(0, "desk:bot", "true"),
            make_log_record(1, "desk:bot", "false"),
        ],
    )
    flagged_df = flag_blocked(spark.read.parquet(hot_pair_messages), block_log_df)
    partition_counts_df = flagged_df.groupBy(
        F.spark_partition_id(), "is_blocked"
    ).count()
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_hot_key_triggers_skew_join_in_stream(
    spark, nothing_broadcast, hot_pair_messages, tmp_path
):
    plans = []
    StreamRunner(
        spark, str(tmp_path / "output"), str(tmp_path / "progress")
    ).on_each_batch(
        stream_table(spark, hot_pair_messages, CHAT_MESSAGES),
        lambda _, batch_df: plans.append(executed_lookup_plan(spark, batch_df)),
    ).awaitTermination()
    assert "skew=true" in plans[0]


@pytest.mark.parametrize(("records_per_flip", "n_joins"), [(100, 1), (1, 2)])
def test_hot_key_with_long_history_triggers_skew_handling_in_every_join(
    spark, nothing_broadcast, hot_pair_messages, records_per_flip, n_joins
):
    values = ["true" if n // records_per_flip % 2 else None for n in range(2100)]
    log_records = [
        make_log_record(n, "desk:bot", value, at(seconds=n))
        for n, value in enumerate(values)
    ]
    messages_df = spark.read.parquet(hot_pair_messages)
    flagged_df = flag_blocked_when_stamped(
        messages_df, block_history(make_df(spark, log_records))
    )
    aggregated_df = flagged_df.groupBy("is_blocked").agg(F.max("message_no"))
    assert get_executed_plan(aggregated_df).count("SortMergeJoin") == n_joins
    aggregated_df.collect()
    assert get_executed_plan(aggregated_df).count("skew=true") == n_joins


def test_moderation_decodes_and_masks_once_without_python_udfs(spark, sample_data):
    dataset = Dataset(spark, sample_data)
    plan = get_executed_plan(
        to_delivered_log(
            Rules.of(dataset).judge(decode_messages(dataset.read("message_log")))
        )
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert plan.count("parseJson(concat(") == 1
    assert plan.count("aggregate(sort_array(") == 1


def test_decodes_once_with_long_entries_and_frequently_updated_key(spark, sample_data):
    block_updates = [
        make_log_record(n, "a:b", "true" if n % 2 else None, at(seconds=n))
        for n in range(3000)
    ]
    rules = Rules(
        make_df(spark, block_updates),
        make_df(spark, make_active_rules("w" * 257, "w" * 5000)),
    )
    # raise_error fails the test if the messages are read eagerly while the plan is being built.
    log_df = (
        Dataset(spark, sample_data)
        .read("message_log")
        .where("raise_error('read') IS NULL")
    )
    plan = get_executed_plan(rules.moderate_when_stamped(decode_messages(log_df)))
    assert plan.count("parseJson(concat(") == 1


def test_blocklist_join_shuffles_one_copy_of_message_text(
    spark, sample_data, nothing_broadcast, capsys
):
    dataset = Dataset(spark, sample_data)
    Rules.of(dataset).moderate(decode_messages(dataset.read("message_log"))).explain(
        "formatted"
    )
    pre_shuffle_plan, shuffle_plan = re.split(
        r"\) Exchange\n", capsys.readouterr().out
    )[:2]
    assert re.search(
        r"CASE WHEN isnull\(\S*message_text\S*\) THEN record_value", pre_shuffle_plan
    )
    assert (
        "message_text" in shuffle_plan.splitlines()[0]
        and "_masked" not in shuffle_plan.splitlines()[0]
    )


def test_masking_does_not_shuffle(spark, sample_data):
    assert "Exchange" not in get_executed_plan(
        stored_messages.mask_text(spark, sample_data)
    )


def test_outcome_aggregation_does_not_shuffle_text(
    spark, sample_data, nothing_broadcast, capsys
):
    conduct.sender_scorecard(spark, sample_data).explain("formatted")
    shuffled_columns = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffled_columns
    assert not any(
        re.search("message_text|_masked#", columns) for columns in shuffled_columns
    )


def test_blocklist_lookup_prunes_text_column(spark, sample_data):
    assert "message_text" not in get_executed_plan(
        stored_messages.block_lookup(spark, sample_data)
    )


def test_community_detection_does_not_broadcast_vertices_or_edges(
    spark, tmp_path, monkeypatch
):
    # Synthetic traffic among three fully connected users.
    messages = [
        make_chat_message(n, *pair, "hi")
        for n, pair in enumerate(permutations(["ann", "bob", "eve"], 2))
    ]
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    original_write_and_read = scratch._write_and_read

    def collect_and_capture_plan(df):
        rows = original_collect(df)
        plans.append(get_executed_plan(df))
        return rows

    def collect_and_materialise(df, path):
        df.collect()
        return original_write_and_read(df, path)

    monkeypatch.setattr(df_class, "collect", collect_and_capture_plan)
    monkeypatch.setattr(scratch, "_write_and_read", collect_and_materialise)
    communities_df = networks.chat_communities(
        spark, write_dataset(tmp_path, chat_messages=messages)
    )
    assert [row.community_id for row in communities_df.collect()] == ["ann"] * 3
    joins = re.findall(r"\w+Join .*", "\n".join(plans))
    join_strategies = {
        join.split()[0] for join in joins if not re.search("pair_key#|hub#", join)
    }
    assert join_strategies == {"SortMergeJoin"}


def test_remoderation_shuffles_small_fraction_of_text_bytes(
    spark, tmp_path, settings, monkeypatch, capsys
):
    # Long synthetic messages; 1 of 100 senders is blocked a day after sending.
    text = "w" * 2000
    messages = [
        make_chat_message(n, f"user{n % 100}", "desk", text) for n in range(2000)
    ]
    later_block = make_log_record(0, "desk:user7", "true", at(days=1))
    data_dir = write_dataset(tmp_path, chat_messages=messages, block_log=[later_block])
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.collect()
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    changes = stored_messages.remoderation_merge(spark, data_dir).collect()
    assert sorted(changes) == [(n, "delete", text, None) for n in range(7, 2000, 100)]
    plans = capsys.readouterr().out
    bytes_per_unit = {"B": 1, "KiB": 1024, "MiB": 1024**2}
    shuffle_sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plans)
    assert (
        0
        < sum(float(size) * bytes_per_unit[unit] for size, unit in shuffle_sizes)
        < len(messages) * len(text) / 4
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_data):
    plan = get_executed_plan(blocks.most_blocked_weekly(spark, sample_data))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_resume_pushes_committed_offset_filter_down_to_scan(spark, sample_data, capsys):
    commits = [
        (1, "fast", 0, 900, at()),
        (2, "slow", 0, 400, at()),
        (3, "fast", 1, 700, at()),
    ]
    consumer_groups = ReaderGroups(make_df(spark, commits, ORDER_COMMITS))
    consumer_groups.pending(Dataset(spark, sample_data).read("order_log")).explain(
        "formatted"
    )
    pushed_offsets = re.findall(
        r"GreaterThanOrEqual\(log_offset,(\d+)\)", capsys.readouterr().out
    )
    assert pushed_offsets == ["400"]
