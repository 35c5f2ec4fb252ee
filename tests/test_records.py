"""Tests for decoding and encoding log records. The corrupt values are synthetic."""

import random
from datetime import UTC, datetime

import pytest

from chatwarden.operators.records import (
    MESSAGE_LAYOUT,
    ORDER_LAYOUT,
    decode_messages,
    decode_orders,
    encode,
)
from chatwarden.sources.schemas import CHAT_MESSAGES, ORDER_OUTBOX
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    at,
    make_df,
    order_id,
    make_log_record,
    collect_tuples,
)

EPOCH = datetime.fromtimestamp(0, UTC)

EMPTY_PAYLOADS = [None, "null", " \tnull\r\n"]
MALFORMED_PAYLOADS = [
    *[
        "",
        " ",
        "NULL",
        "null x",
        "[]",
        '[{"id":"a"}]',
        '"text"',
        "7",
        '{"id":"a"',
        '{"id":"a",}',
    ],
    *[
        "{'id':'a'}",
        "{id:1}",
        '{"id":01}',
        '{"id":NaN}',
        '{"id":"a\tb"}',
        '\ufeff{"id":"a"}',
    ],
    *['{"id":"a"} x', '{"id":"a"}]', '{"id":"a"},1]', '{"id":"a"}{"id":"b"}', "{},{}"],
    *['{"id":"a","id":"a"}', '{"id":"a","\\u0069d":"b"}', '{"x":1,"x":2}'],
    *['{"text":{}}', '{"senderId":["a"]}', '{"timestamp":[]}', '{"timestamp":true}'],
]
TEXT_CASES = {
    "{}": None,
    ' \n{ "text" : null } ': None,
    '{"TEXT":"a","other":{"text":"b"}}': None,
    '{"text":""}': "",
    '{"text":"{[1]}"}': "{[1]}",
    '{"text":"1.50"}': "1.50",
    '{"text":"\\ud83d\\ude00\\n\\/"}': "😀\n/",
    '{"text":false}': "false",
    '{"a":"b\\":1","text":1.50,"c":{"text":2}}': "1.50",
    '{"text":-0}': "-0",
    '{"text":1e3}': "1e3",
    '{"text":1E999}': "1E999",
    '{"text":%s}' % ("9" * 50): "9" * 50,
}
TIMESTAMP_CASES = {
    '"2026-03-02T00:00:00Z"': at(),
    '"2026-03-02T03:00+03:00"': at(),
    '"2026-03-01T18:30:00.999999999-05:30"': at(microseconds=999_999),
    "1772409600": at(),
    '"1772409600.25"': at(milliseconds=250),
    "1772409600.999999999": at(microseconds=999_999),
    "1772409600." + "9" * 40: at(microseconds=999_999),
    "1.7724096000000019e9": at(microseconds=1),
    "0": EPOCH,
    '"0001-01-01T00:00:00Z"': datetime.min.replace(tzinfo=UTC),
    "253402300799.9999999": datetime.max.replace(tzinfo=UTC),
}
INVALID_TIMESTAMPS = [
    *[
        '"soon"',
        '""',
        '"2026-03-02"',
        '"2026-03-02T00:00:00"',
        '"2026-03-02 00:00:00Z"',
    ],
    *['"2026-02-30T00:00:00Z"', '"2026-03-02T00:00:00Z\\n"', '"0000-12-31T00:00:00Z"'],
    *["1772409600000", "253402300800", "-62135596801", "1e400", '" 1"'],
]


def decode_all(spark, decoder, payloads, column):
    log_df = make_df(
        spark,
        [
            make_log_record(offset, None, payload)
            for offset, payload in enumerate(payloads)
        ],
    )
    rows = collect_tuples(decoder(log_df).select("log_offset", "status", column))
    return {payloads[offset]: (status, decoded) for offset, status, decoded in rows}


@pytest.mark.parametrize(
    ("values", "status"), [(EMPTY_PAYLOADS, "empty"), (MALFORMED_PAYLOADS, "malformed")]
)
def test_empty_and_malformed_payloads_get_status_and_null_fields(spark, values, status):
    decoded = decode_all(spark, decode_messages, values, "message_id")
    assert decoded == dict.fromkeys(values, (status, None))


def test_string_fields_preserve_original_text(spark):
    decoded = decode_all(spark, decode_messages, list(TEXT_CASES), "message_text")
    assert decoded == {payload: ("valid", text) for payload, text in TEXT_CASES.items()}


def test_timestamps_are_truncated_to_microseconds_or_rejected(spark):
    expected = {
        f'{{"timestamp":{text}}}': ("valid", timestamp)
        for text, timestamp in TIMESTAMP_CASES.items()
    }
    expected |= {
        f'{{"timestamp":{text}}}': ("malformed", None) for text in INVALID_TIMESTAMPS
    }
    assert decode_all(spark, decode_messages, list(expected), "sent_at") == expected


def test_decoding_fuzzed_records_matches_strict_parser(spark):
    rng = random.Random(5)
    originals = [
        '{"id":-1.50,"text":"a\\":1\\n","timestamp":1772409600.123456789}',
        '{"id": "7", "x": [1, {"y": null}], "text": true, "timestamp": "17.5"}',
        '{"text":"[я]","timestamp":"2026-03-02T08:00:00.25+03:00"}',
    ]

    def corrupt(payload):
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(payload))
            inserted = rng.choice(["", "", *'{}[]",:.-+e0139 \\\tZ'])
            payload = payload[:index] + inserted + payload[index + rng.randint(0, 2) :]
        return payload

    payloads = sorted({corrupt(rng.choice(originals)) for _ in range(30_000)})
    log_df = make_df(spark, [make_log_record(0, None, payload) for payload in payloads])
    valid_df = decode_messages(log_df).filter("status = 'valid'")
    assert_same_rows(
        valid_df.select("record_value", "message_id", "message_text", "sent_at"),
        [
            (payload, *fields)
            for payload in payloads
            if (fields := brute_force.decode_message(payload))
        ],
    )


def test_order_id_must_be_valid_or_null(spark):
    valid_id = order_id(1)
    expected = {
        f'{{"id":"{valid_id.upper()}"}}': ("valid", valid_id),
        '{"username":"ann"}': ("valid", None),
        f'{{"id":"{valid_id}\\n"}}': ("malformed", None),
        f'{{"id":"{valid_id[:-1]}"}}': ("malformed", None),
        '{"id":12}': ("malformed", None),
    }
    assert decode_all(spark, decode_orders, list(expected), "order_id") == expected


def test_json_is_compact_and_epoch_seconds_have_nine_decimals(spark):
    timestamps = [at(milliseconds=250), EPOCH, datetime.fromtimestamp(-1e-6, UTC), None]
    epoch_seconds = ["1772409600.250000000", "0.000000000", "-0.000001000", "null"]
    orders_df = make_df(
        spark,
        [(None, '"\\\t\x1f/é😀', timestamp) for timestamp in timestamps],
        ORDER_OUTBOX,
    )
    json_prefix = '{"id":null,"username":"\\"\\\\\\t\\u001F/é😀","createdAt":'
    assert_same_rows(
        orders_df.select(encode(ORDER_LAYOUT)),
        [(f"{json_prefix}{text}}}",) for text in epoch_seconds],
    )


@pytest.mark.parametrize("iso_time", [False, True])
def test_encode_decode_round_trip(spark, iso_time):
    texts = [None, "", "null", "1.50", "[]", ',"timestamp":0E-9}', "\x00\n\u2028\\😀"]
    dst_gap_timestamp = at(days=6, hours=2.5)
    pre_gregorian_timestamp = datetime(1500, 3, 1, tzinfo=UTC)
    timestamps = [
        None,
        EPOCH,
        at(microseconds=1),
        pre_gregorian_timestamp,
        dst_gap_timestamp,
    ]
    messages = [
        (1, text, text, text, text, timestamp, at())
        for text in texts
        for timestamp in timestamps
    ]
    payload_columns = [*MESSAGE_LAYOUT.strings.values(), MESSAGE_LAYOUT.time_column]
    messages_df = make_df(spark, messages, CHAT_MESSAGES)
    decoded_df = decode_messages(
        messages_df.select(encode(MESSAGE_LAYOUT, iso_time).alias("record_value"))
    )
    assert_same_rows(
        decoded_df.select(*payload_columns), messages_df.select(*payload_columns)
    )


def test_payloads_exceeding_parser_limits_are_malformed(spark):
    valid_size_by_expr = {
        "CONCAT('{\"text\":\"', REPEAT('a', n * 21000), '\"}')": 900,
        "CONCAT('{\"x\":', REPEAT('[', n), REPEAT(']', n), '}')": 400,
        "CONCAT('{\"x\":', REPEAT('1', n), '}')": 1000,
    }
    for payload_expr, valid_size in valid_size_by_expr.items():
        sizes_df = spark.range(1).selectExpr(f"explode(array({valid_size}, 1100)) AS n")
        decoded_df = decode_messages(
            sizes_df.selectExpr("n", f"{payload_expr} AS record_value")
        )
        assert_same_rows(
            decoded_df.select("n", "status"),
            [(valid_size, "valid"), (1100, "malformed")],
        )
