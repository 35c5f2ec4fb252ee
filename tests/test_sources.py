"""Tests for readers, output tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chatwarden.sources import topics
from chatwarden.sources.inputs import read_log, stream_log
from chatwarden.sources.layout import MissingColumnsError
from chatwarden.sources.outputs import (
    AppendTable,
    MergedTable,
    promote_committed_folders,
    replace_tables,
)
from chatwarden.sources.schemas import BIGINT, LOG, STRING, schema_of
from chatwarden.sources.scratch import (
    frees_working_tables,
    materialize,
    new_scratch_path,
    temporary_table,
)
from chatwarden.streaming.runner import StreamRunner
from tests.support.failures import crash_at_rename
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    make_df_from_columns,
    make_df,
    make_log_record,
)

COUNTS = schema_of(key=STRING, n=BIGINT)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def inject_failure(rows):
    return rows.repartition(2).withColumn(
        "n", F.raise_error("lost executor").cast("bigint")
    )


@pytest.mark.parametrize("read", [read_log, stream_log])
def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path, read):
    path = add_file(
        tmp_path, [(1, "k")], schema_of(log_offset=BIGINT, record_key=STRING)
    )
    with pytest.raises(
        MissingColumnsError, match="log_partition, record_value, record_ts"
    ):
        read(spark, path)


@pytest.mark.parametrize("absent", LOG.names)
def test_required_columns_are_validated_in_every_file(spark, tmp_path, absent):
    add_file(tmp_path / "a", [make_log_record(1, "k", "true")])
    make_df(spark, [make_log_record(2, "k", "true")]).drop(absent).write.parquet(
        str(tmp_path / "b")
    )
    with pytest.raises(MissingColumnsError, match=absent):
        read_log(spark, str(tmp_path))


def test_stream_fails_when_new_file_is_missing_a_column(spark, tmp_path):
    log_path = add_file(tmp_path / "log", [make_log_record(1, "k", None)])
    batch_counts = []
    stream_df = stream_log(spark, log_path)
    runner = StreamRunner(spark, str(tmp_path / "output"), str(tmp_path / "progress"))

    def process_available_batches():
        runner.on_each_batch(
            stream_df, lambda _, rows: batch_counts.append(rows.count())
        ).awaitTermination()

    process_available_batches()
    make_df(spark, [make_log_record(2, "k", "true")]).drop(
        "record_value"
    ).write.parquet(f"{log_path}/later")
    with pytest.raises(PySparkException, match="lacks the column record_value"):
        process_available_batches()
    assert batch_counts == [1] and stream_df.schema == LOG


def test_discovers_files_in_nested_and_partitioned_directories(spark, tmp_path):
    rows = [
        make_log_record(1, "k", "true"),
        make_log_record(2, "k", None),
        make_log_record(3, None, "x", partition=1),
    ]
    for folder, row in zip(
        ["nested", "nested/2026 03", "nested/load=1/deep"], rows, strict=True
    ):
        add_file(tmp_path / folder, [row])
    make_df(spark, rows).write.parquet(
        str(tmp_path / "split"), partitionBy="log_partition"
    )
    for location in ("nested", "split"):
        assert_same_rows(read_log(spark, str(tmp_path / location)), rows)


def test_log_without_files_is_empty(spark, tmp_path):
    assert read_log(spark, str(tmp_path)).collect() == []


def test_table_replacement_is_atomic(spark, tmp_path):
    first_df = replace_tables(str(tmp_path), counts=make_df(spark, [("a", 1)], COUNTS))
    second_df = replace_tables(
        str(tmp_path), counts=first_df.withColumn("n", F.col("n") + 1)
    )
    with pytest.raises(PySparkException):
        replace_tables(str(tmp_path), counts=inject_failure(second_df))
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), [("a", 2)])
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert_same_rows(spark.read.parquet(str(backup_path)), [("a", 1)])


@pytest.mark.parametrize("rename", range(5))
def test_multi_table_replacement_is_atomic_after_crash_at_any_rename(
    spark, tmp_path, rename
):
    old_df, new_df = (make_df(spark, [("a", n)], COUNTS) for n in (1, 2))
    replace_tables(str(tmp_path), left=old_df, right=old_df)
    with crash_at_rename(rename):
        replace_tables(str(tmp_path), left=new_df, right=new_df)
    promote_committed_folders(spark, str(tmp_path))
    for name in ("left", "right"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), new_df if rename else old_df
        )


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS)
    df = make_df(spark, [("a", 1)], COUNTS)
    with pytest.raises(PySparkException):
        table.append(0, inject_failure(df))
    assert table.read().collect() == []
    assert [table.append(load_id, df) for load_id in (0, 0, 1)] == [True, False, True]
    assert_same_rows(spark.read.parquet(table.path), [("a", 1, 0), ("a", 1, 1)])


@pytest.mark.parametrize("fold_every", [1, 3])
def test_merged_table_is_idempotent_and_supports_time_travel(
    spark, tmp_path, fold_every
):
    table = MergedTable(spark, str(tmp_path), COUNTS, add_up, fold_every)
    for load_id in (0, 1, 1, 3, 4, 0):
        table.merge(load_id, make_df(spark, [("a", 1), ("a", 1)], COUNTS))
    assert_same_rows(table.read(), [("a", 8)])
    assert_same_rows(table.read(as_of=1), [("a", 4)])
    with pytest.raises(ValueError, match="load 2"):
        table.merge(2, make_df(spark, [], COUNTS))


def test_small_loads_do_not_rewrite_a_large_table(spark, tmp_path):
    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    table = MergedTable(spark, str(tmp_path), COUNTS, add_up, fold_every=2)
    large_df = spark.range(20_000).selectExpr("sha1(string(id)) AS key", "1L AS n")
    table.merge(0, large_df)
    initial_bytes = get_stored_bytes()
    for load_id in range(1, 6):
        table.merge(load_id, make_df(spark, [("a", 1)], COUNTS))
    assert get_stored_bytes() < 1.02 * initial_bytes and len(table.live_folders()) == 3
    assert_same_rows(table.read().filter("key = 'a'"), [("a", 5)])
    for load_id in (6, 7):
        table.merge(load_id, large_df.union(large_df.selectExpr("upper(key)", "n")))
    assert len(table.live_folders()) == 1
    assert_same_rows(table.read().agg(F.sum("n")), [(100_005,)])


def test_query_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_files = []

    @frees_working_tables
    def query(session):
        numbers_df = materialize(session.range(3), "numbers")
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in numbers_df.inputFiles()
        )
        return numbers_df.agg(F.sum("id").alias("total"))

    assert_same_rows(query(spark), [(3,)])
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_temporary_table_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with temporary_table(spark.range(3), "numbers") as numbers_df:
        data_file = Path(numbers_df.inputFiles()[0].removeprefix("file://"))
        assert data_file.exists() and data_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not data_file.parent.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_topic_urls_are_parsed_into_kafka_options():
    # The broker addresses are placeholders.
    topic_url = (
        "kafka://one.example:9092,two.example:9092/messages?maxOffsetsPerTrigger=10"
    )
    assert topics.stream_options(topic_url, cores=64) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "messages",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "10",
    }
    assert "maxOffsetsPerTrigger" in topics.stream_options(
        "kafka://one.example:9092/a", cores=1
    )
    assert {"topic": "messages", "kafka.acks": "all"}.items() <= topics.write_options(
        topic_url
    ).items()
    with pytest.raises(ValueError, match="host:port/topic"):
        topics.read_options("kafka://one.example:9092", cores=1)


def test_kafka_rows_map_to_log_records_and_back(spark):
    kafka_df = make_df_from_columns(
        spark,
        key=["ключ".encode()],
        value=[b"true"],
        partition=[2],
        offset=[5],
        timestamp=[at()],
    )
    log_df = topics.to_log(kafka_df)
    assert log_df.schema == LOG
    assert_same_rows(log_df, [make_log_record(5, "ключ", "true", partition=2)])
    assert_same_rows(topics.from_log(log_df).drop("headers"), [("ключ", "true", 2)])
