"""Queue messages for review when the recipient blocks the sender shortly afterwards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatwarden.functions.keys import pair_key
from chatwarden.functions.times import MINUTE, floor_time, micros_between, add_micros
from chatwarden.operators.changelog import filter_keyed_records, is_rule_enabled
from chatwarden.sources.inputs import Dataset, stream_log, stream_table
from chatwarden.sources.schemas import BIGINT, CHAT_MESSAGES, STRING, schema_of
from chatwarden.streaming.playback import TrialRun
from chatwarden.streaming.runner import StreamRunner, with_optional_watermark

REACTION_WINDOW = 10 * MINUTE

REVIEW_QUEUE = schema_of(
    message_no=BIGINT, block_offset=BIGINT, pair_key=STRING, delay_micros=BIGINT
)


def _bucket_and_salt_messages(messages: DataFrame, salts: int) -> DataFrame:
    return messages.select(
        pair_key().alias("pair_key"),
        floor_time("record_ts", REACTION_WINDOW).alias("slot"),
        F.pmod(F.hash("message_no"), salts).alias("salt"),
        "message_no",
        F.col("record_ts").alias("written_at"),
    )


def _bucket_and_salt_blocks(block_log: DataFrame, salts: int) -> DataFrame:
    """Replicate each block across its own time bucket, the previous bucket and every salt."""
    time_bucket = floor_time("record_ts", REACTION_WINDOW)
    return (
        filter_keyed_records(block_log)
        .filter(is_rule_enabled())
        .select(
            F.col("record_key").alias("pair_key"),
            F.explode(
                F.array(add_micros(time_bucket, -REACTION_WINDOW), time_bucket)
            ).alias("slot"),
            F.col("log_offset").alias("block_offset"),
            F.col("record_ts").alias("blocked_at"),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )


def start_review_queue(
    spark: SparkSession,
    chat_messages: str,
    block_log: str,
    output: str,
    progress: str,
    interval: str | None = None,
    keep_state: str | None = None,
    salts: int = 4,
) -> StreamingQuery:
    """Join the message and block streams, appending messages followed by a block within ten minutes.

    The join key includes a ten-minute time bucket, so a block is never compared with a pair's full
    history. State is kept indefinitely unless `keep_state` sets a watermark, such as `"30 days"`.
    Salting spreads a skewed pair and bucket over `salts` tasks, at the cost of that many copies
    of each block. `salts` must not change for the lifetime of the checkpoint at `progress`.
    """
    messages = _bucket_and_salt_messages(
        stream_table(spark, chat_messages, CHAT_MESSAGES), salts
    )
    blocks = _bucket_and_salt_blocks(stream_log(spark, block_log), salts)
    matches = (
        with_optional_watermark(messages, "slot", keep_state)
        .join(
            with_optional_watermark(blocks, "slot", keep_state),
            ["pair_key", "slot", "salt"],
        )
        .withColumn("delay_micros", micros_between("written_at", "blocked_at"))
        .filter(F.col("delay_micros").between(1, REACTION_WINDOW))
    )
    return StreamRunner(spark, output, progress, interval).to_files(
        matches.select(*REVIEW_QUEUE.names)
    )


def block_after_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages and the block log, and return the review queue."""
    input_paths = Dataset(spark, data_dir).paths("chat_messages", "block_log")
    output = TrialRun.named(spark, "review-queue").play(
        start_review_queue, *input_paths
    )
    return spark.read.schema(REVIEW_QUEUE).parquet(output)
