"""Declared schemas for the input tables and for outputs shared by several jobs."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A partitioned, append-only log of keyed records.
LOG = schema_of(
    log_offset=BIGINT,
    log_partition=BIGINT,
    record_key=STRING,
    record_value=STRING,
    record_ts=TIMESTAMP,
)

# Quarantined log records, with the rejection reason.
QUARANTINE = StructType([*LOG, StructField("reason", STRING)])

CHAT_MESSAGES = schema_of(
    message_no=BIGINT,
    message_id=STRING,
    sender_id=STRING,
    recipient_id=STRING,
    message_text=STRING,
    sent_at=TIMESTAMP,
    record_ts=TIMESTAMP,
)

WORD_DRAFTS = schema_of(draft_no=BIGINT, record_key=STRING, record_value=STRING)

MESSAGE_REVIEWS = schema_of(
    review_no=BIGINT, message_no=BIGINT, abusive=IntegerType(), reviewed_at=TIMESTAMP
)

ORDER_OUTBOX = schema_of(order_id=STRING, username=STRING, created_at=TIMESTAMP)

# Columns that every order log consumer stores for a record.
CONSUMED_ORDER_COLUMNS = {
    "log_partition": BIGINT,
    "log_offset": BIGINT,
    "status": STRING,
    "order_id": STRING,
    "username": STRING,
    "created_at": TIMESTAMP,
}

ORDER_COMMITS = schema_of(
    commit_no=BIGINT,
    reader_group=STRING,
    log_partition=BIGINT,
    next_offset=BIGINT,
    committed_at=TIMESTAMP,
)

RULE_LOGS = ("block_log", "word_log")
LOGS = ("message_log", *RULE_LOGS, "order_log")

TABLES = {
    **dict.fromkeys(LOGS, LOG),
    "chat_messages": CHAT_MESSAGES,
    "word_drafts": WORD_DRAFTS,
    "message_reviews": MESSAGE_REVIEWS,
    "order_outbox": ORDER_OUTBOX,
    "order_commits": ORDER_COMMITS,
}
