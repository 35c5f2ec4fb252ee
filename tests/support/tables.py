"""Helpers for building small input tables and normalising results for comparison."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chatwarden.sources.schemas import LOG, TABLES

START = datetime(2026, 3, 2, tzinfo=UTC)


def at(**elapsed):
    return START + timedelta(**elapsed)


def make_log_record(offset, key, value, timestamp=START, partition=0):
    """Build a row that matches the log schema."""
    return (offset, partition, key, value, timestamp)


def make_active_rules(*keys):
    """Build a rule log that activates the given keys."""
    return [make_log_record(offset, key, "true") for offset, key in enumerate(keys)]


def make_chat_message(message_no, sender, recipient, text, timestamp=START):
    """Build a `chat_messages` row."""
    return (message_no, f"m{message_no}", sender, recipient, text, timestamp, timestamp)


def make_raw_message(offset, sender, recipient, text, timestamp=START, message_id=None):
    """Build a well-formed `message_log` row."""
    body = {
        "id": message_id or f"m{offset}",
        "senderId": sender,
        "recipientId": recipient,
        "text": text,
        "timestamp": timestamp.isoformat(),
    }
    return make_log_record(
        offset, sender, json.dumps(body, ensure_ascii=False), timestamp
    )


def order_id(order_no):
    return str(uuid.UUID(int=0xABCDEF << 100 | order_no))


def make_raw_order(offset, order_no, username="ann", timestamp=START, partition=0):
    """Build a well-formed `order_log` row."""
    body = {
        "id": order_id(order_no),
        "username": username,
        "createdAt": timestamp.isoformat(),
    }
    return make_log_record(
        offset, order_id(order_no), json.dumps(body), timestamp, partition
    )


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=LOG):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def add_file(table_dir, rows, schema=LOG):
    """Atomically add a Parquet file to a table directory and return the directory path."""
    table_dir = Path(table_dir)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), table_dir / "_partial")
    (table_dir / "_partial").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(table_dir)


def write_dataset(root, **tables):
    """Write a dataset with the given rows per table, leaving the other tables empty."""
    for name, schema in TABLES.items():
        add_file(Path(root) / f"{name}.parquet", tables.get(name, []), schema)
    return str(root)


def query_files(data_dir, sql):
    """Run a DuckDB query against a dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table):
    """Collect a DataFrame or Arrow table as tuples, with UTC timestamps and rounded doubles."""
    if not isinstance(table, pa.Table):
        table = table.toArrow()

    def normalise_column(column):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        return [round(v, 10) if isinstance(v, float) else v for v in column.to_pylist()]

    return list(zip(*map(normalise_column, table.columns), strict=True))


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. `expected` may also be a list of tuples."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else collect_tuples(expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"
