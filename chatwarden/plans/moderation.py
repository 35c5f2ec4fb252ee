"""Batch moderation of a raw message log: backfill, point-in-time replay and fail-fast mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.times import utc_day
from chatwarden.operators import verdicts
from chatwarden.operators.records import EMPTY, MALFORMED, decode_messages
from chatwarden.operators.verdicts import MASKED, OUTCOMES, Rules, has_outcome
from chatwarden.sources.inputs import Dataset, read_log
from chatwarden.sources.outputs import AppendTable, replace_tables
from chatwarden.sources.schemas import BIGINT, STRING, TIMESTAMP, schema_of
from chatwarden.sources.scratch import new_scratch_path, temporary_table

STRICT_DELIVERIES = schema_of(
    log_offset=BIGINT,
    record_key=STRING,
    message_id=STRING,
    sender_id=STRING,
    recipient_id=STRING,
    message_text=STRING,
    sent_at=TIMESTAMP,
    outcome=STRING,
)


class ModerationStopped(RuntimeError):
    """Raised when fail-fast moderation reaches a record it cannot process."""

    def __init__(self, log_offset: int, reason: str):
        super().__init__(f"moderation stopped at offset {log_offset}: {reason}")
        self.log_offset = log_offset
        self.reason = reason


def backfill(
    spark: SparkSession, message_log: str, block_log: str, word_log: str, output: str
) -> DataFrame:
    """Moderate an entire log using the current rules.

    Overwrites four tables under `output`: `delivered`, `quarantine`, `audit` (contains unmasked
    text) and `summary` (counts of all records by outcome). Returns `delivered`.
    """
    messages = decode_messages(read_log(spark, message_log))
    rules = Rules.read(spark, block_log, word_log)
    with temporary_table(rules.moderate(messages), "judged") as moderated:
        return replace_tables(
            output,
            delivered=_to_strict_deliveries(moderated),
            quarantine=verdicts.get_quarantined_records(moderated),
            audit=verdicts.build_audit_trail(moderated),
            summary=moderated.groupBy("outcome").agg(F.count("*").alias("n_records")),
        )


def replay(
    spark: SparkSession, message_log: str, block_log: str, word_log: str, output: str
) -> DataFrame:
    """Moderate an entire log using the rules as of each record's timestamp.

    Overwrites the `outcomes`, `delivered` and `quarantine` tables under `output`. Returns
    `outcomes`, which has one row per valid record.
    """
    messages = decode_messages(read_log(spark, message_log))
    replayed = Rules.with_history(spark, block_log, word_log).moderate_when_stamped(
        messages
    )
    with temporary_table(replayed, "judged") as moderated:
        outcomes = moderated.filter(~has_outcome(EMPTY, MALFORMED)).select(
            "log_offset",
            "message_id",
            "outcome",
            F.col("delivered_text").alias("message_text"),
        )
        return replace_tables(
            output,
            outcomes=outcomes,
            delivered=_to_strict_deliveries(moderated),
            quarantine=verdicts.get_quarantined_records(moderated),
        )


def moderate_until_error(
    spark: SparkSession, message_log: str, block_log: str, word_log: str, output: str
) -> None:
    """Moderate a single-partition log, failing at the first record that cannot be processed.

    Appends earlier deliveries to `<output>/delivered`, then raises `ModerationStopped`. A restart
    resumes after the last delivered offset, so it fails on the same record until that is fixed.
    Multi-partition logs are rejected because their records have no total order.
    """
    deliveries = _strict_deliveries_table(spark, output)
    rules = Rules.read(spark, block_log, word_log)
    pending = read_log(spark, message_log)
    if pending.select("log_partition").distinct().count() > 1:
        raise ValueError(f"{message_log} has more than one partition")
    (last_delivered_offset,) = deliveries.read().agg(F.max("log_offset")).first()
    if last_delivered_offset is not None:
        pending = pending.filter(F.col("log_offset") > last_delivered_offset)
    rejects = verdicts.find_unusable_records(decode_messages(pending), rules.block_log)
    first_reject = rejects.select("log_offset", "reason").orderBy("log_offset").first()
    if first_reject is not None:
        pending = pending.filter(F.col("log_offset") < first_reject.log_offset)
    moderated = rules.judge(decode_messages(pending))
    deliveries.append(deliveries.next_load(), verdicts.delivered(moderated))
    if first_reject is not None:
        raise ModerationStopped(first_reject.log_offset, first_reject.reason)


def _strict_deliveries_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/delivered", STRICT_DELIVERIES)


def _to_strict_deliveries(moderated: DataFrame) -> DataFrame:
    return verdicts.delivered(moderated).select(
        "log_offset",
        "record_key",
        "message_id",
        "sender_id",
        "recipient_id",
        "message_text",
        "sent_at",
        has_outcome(MASKED).alias("was_masked"),
        utc_day("record_ts").alias("record_day"),
    )


def _log_locations(spark: SparkSession, data_dir: str) -> list[str]:
    return Dataset(spark, data_dir).paths("message_log", "block_log", "word_log")


def moderate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to the raw log and return the delivered messages after masking."""
    return backfill(
        spark, *_log_locations(spark, data_dir), new_scratch_path(spark, "backfill")
    )


def moderate_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's outcome and text using the rules as of its record timestamp."""
    return replay(
        spark, *_log_locations(spark, data_dir), new_scratch_path(spark, "replay")
    )


def moderate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages delivered by fail-fast moderation, plus the failing record, if any."""
    output = new_scratch_path(spark, "strict")
    failure = None
    try:
        moderate_until_error(spark, *_log_locations(spark, data_dir), output)
    except ModerationStopped as exc:
        failure = spark.range(1).select(
            F.lit(exc.log_offset), F.lit(exc.reason), F.lit(None)
        )
    delivered = (
        _strict_deliveries_table(spark, output)
        .read()
        .select("log_offset", "outcome", "message_text")
    )
    return delivered if failure is None else delivered.union(failure)


def moderation_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records by day and outcome, using the rules as of each record's timestamp."""
    dataset = Dataset(spark, data_dir)
    moderated = Rules.of(dataset).judge_when_stamped(
        decode_messages(dataset.read("message_log"))
    )
    return moderated.groupBy(utc_day("record_ts").alias("record_day")).agg(
        F.count("*").alias("n_records"), *verdicts.count_outcomes(*OUTCOMES)
    )
