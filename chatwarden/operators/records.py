"""Decoding and encoding of the JSON records in message and order logs.

Decoding never fails a job. Each record gets a `status`: `empty` for a null value or JSON null,
`valid` for a single strict JSON object whose known fields can be parsed, otherwise `malformed`.
Unknown fields are ignored and missing fields are null. Streaming DataFrames are also supported.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatwarden.functions import strict_json
from chatwarden.functions.keys import is_valid_order_id
from chatwarden.functions.times import epoch_seconds, iso_micros
from chatwarden.operators.frames import evaluate_once

VALID = "valid"
EMPTY = "empty"
MALFORMED = "malformed"

_RAW_COLUMN = "record_value"
_PARSED_COLUMN = "_parsed"
_TIME_TEXT_COLUMN = "_time_text"


@dataclass(frozen=True)
class RecordLayout:
    """Field-to-column mapping for a flat JSON record: string fields followed by one timestamp."""

    strings: Mapping[str, str]
    time_member: str
    time_column: str


# Field names of the two wire formats, in serialization order.
MESSAGE_LAYOUT = RecordLayout(
    {
        "id": "message_id",
        "senderId": "sender_id",
        "recipientId": "recipient_id",
        "text": "message_text",
    },
    "timestamp",
    "sent_at",
)
ORDER_LAYOUT = RecordLayout(
    {"id": "order_id", "username": "username"}, "createdAt", "created_at"
)


def is_valid() -> Column:
    """Return whether a decoded record is valid."""
    return F.col("status") == VALID


def decode_messages(log: DataFrame) -> DataFrame:
    """Add `status` and the five message columns, which are null unless the record is valid."""
    return _decode(log, MESSAGE_LAYOUT, is_usable=F.lit(True))


def decode_orders(log: DataFrame) -> DataFrame:
    """Add `status` and the three order columns, which are null unless the record is valid.

    Order IDs are lower-cased. A null ID is allowed, but an invalid one makes the record malformed.
    """
    has_usable_id = F.isnull("order_id") | is_valid_order_id("order_id")
    return _decode(log, ORDER_LAYOUT, has_usable_id).withColumn(
        "order_id", F.lower("order_id")
    )


def encode(layout: RecordLayout, iso_time: bool = False) -> Column:
    """Serialize a row to compact JSON, with its timestamp as unquoted epoch seconds or ISO-8601."""
    fields = {field: F.col(column) for field, column in layout.strings.items()}
    fields[layout.time_member] = (iso_micros if iso_time else epoch_seconds)(
        layout.time_column
    )
    # Zero is the only epoch value that the JSON writer formats in scientific notation.
    time_prefix = f',"{layout.time_member}":'
    json = strict_json.json_object(**fields)
    return F.replace(
        json, F.lit(f"{time_prefix}0E-9"), F.lit(f"{time_prefix}0.000000000")
    )


def _decode(log: DataFrame, layout: RecordLayout, is_usable: Column) -> DataFrame:
    checks = [
        strict_json.is_object(F.col(_RAW_COLUMN), F.col(_PARSED_COLUMN)),
        F.isnull(_TIME_TEXT_COLUMN)
        | strict_json.is_in_timestamp_range(F.col(layout.time_column)),
        is_usable,
    ]
    fields = []
    for field, column in layout.strings.items():
        checks.append(
            ~strict_json.is_nested(F.col(_PARSED_COLUMN), field, F.col(column))
        )
        fields.append(
            strict_json.raw_member_text(F.col(_RAW_COLUMN), field, F.col(column)).alias(
                column
            )
        )
    record = F.when(reduce(and_, checks), F.struct(*fields, layout.time_column))
    status = (
        F.when(F.isnotnull("_record"), VALID)
        .when(strict_json.is_json_null(F.col(_RAW_COLUMN)), EMPTY)
        .otherwise(MALFORMED)
    )
    decoded = evaluate_once(_parse_json_fields(log, layout), "_record", record)
    return decoded.select(*log.columns, status.alias("status"), "_record.*")


def _parse_json_fields(log: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each value once and add the layout's columns, without validating the record."""
    columns = {**layout.strings, layout.time_member: _TIME_TEXT_COLUMN}
    field_exprs = {
        columns[field]: strict_json.member_text(F.col(_PARSED_COLUMN), field)
        for field in columns
    }
    time_text = F.col(_TIME_TEXT_COLUMN)
    # The parser keeps decimals exact. Only numbers it renders in scientific notation were rounded.
    raw_time_text = strict_json.raw_member_text(
        F.col(_RAW_COLUMN), layout.time_member, time_text
    )
    return (
        log.withColumn(
            _PARSED_COLUMN, strict_json.parse_with_checksum(F.col(_RAW_COLUMN))
        )
        .withColumns(field_exprs)
        .withColumn(
            _TIME_TEXT_COLUMN,
            F.when(time_text.contains("E"), raw_time_text).otherwise(time_text),
        )
        .withColumn(layout.time_column, strict_json.parse_time(time_text))
    )
