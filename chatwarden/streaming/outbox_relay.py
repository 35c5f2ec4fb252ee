"""Relay unpublished orders from the outbox to an existing order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatwarden.functions.keys import is_valid_order_id
from chatwarden.operators.frames import lookup_join
from chatwarden.operators.publishing import Destination
from chatwarden.operators.records import decode_orders
from chatwarden.plans.orders import ORDER_LOG_PARTITIONS, to_order_records
from chatwarden.sources.inputs import Dataset, stream_table
from chatwarden.sources.outputs import AppendTable
from chatwarden.sources.schemas import BIGINT, ORDER_OUTBOX, STRING, schema_of
from chatwarden.sources.scratch import workspace
from chatwarden.streaming.playback import Playback, TrialRun
from chatwarden.streaming.runner import StreamRunner

PREEXISTING_ORDERS = schema_of(log_partition=BIGINT, order_id=STRING)


class OutboxRelay:
    """Appends orders to a destination, skipping those present before the relay's first run."""

    def __init__(self, spark: SparkSession, destination: str, output: str):
        self.destination = Destination(spark, destination, output)
        self.rejected = AppendTable(spark, f"{output}/rejected", ORDER_OUTBOX)
        self._earlier = AppendTable(spark, f"{output}/earlier", PREEXISTING_ORDERS)
        self._partitions: list[int] = []

    def relay(self, batch_no: int, orders: DataFrame) -> None:
        """Publish a batch of orders, skipping it if `batch_no` was already published."""
        self._partitions = self._partitions or self._note_earlier_content()
        self.rejected.append(batch_no, orders.filter(~is_valid_order_id("order_id")))
        with workspace(orders.sparkSession, "relay") as materialize:
            records = materialize(to_order_records(orders, self._partitions))
            existing_keys = self._earlier.read().select(
                F.col("order_id").alias("record_key")
            )
            # Semi-join on this batch's keys first so the existing ids are scanned but not shuffled.
            sent_keys = lookup_join(
                existing_keys,
                records.select("record_key").distinct(),
                ["record_key"],
                "semi",
            )
            unsent = materialize(
                lookup_join(records, sent_keys.distinct(), ["record_key"], "anti")
            )
            self.destination.append(batch_no, unsent, "position", self._partitions)

    def _note_earlier_content(self) -> list[int]:
        """Snapshot the destination's order ids on the first run, and return its partitions."""
        if not self._earlier.loads():
            self._earlier.append(0, decode_orders(self.destination.read()))
        rows = self._earlier.read().select("log_partition").distinct().collect()
        return sorted(row.log_partition for row in rows) or list(
            range(ORDER_LOG_PARTITIONS)
        )


def start_outbox_relay(
    spark: SparkSession,
    order_outbox: str,
    destination: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish orders missing from a topic or a file-based log, continuing from its end offsets.

    Orders without a valid id go to `<output>/rejected`. An order is skipped if the destination
    had a valid record with its id before the first run; any other is sent every time it arrives.
    """
    orders = stream_table(spark, order_outbox, ORDER_OUTBOX)
    relay = OutboxRelay(spark, destination, output)
    return StreamRunner(spark, output, progress, interval).on_each_batch(
        orders, relay.relay
    )


def order_outbox_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay to a copy of the order log with a restart halfway, and return the appended records."""
    dataset = Dataset(spark, data_dir)
    run = TrialRun.named(spark, "relay")
    destination = f"{run.output}-log"
    dataset.read("order_log").write.parquet(destination)
    outbox = Playback(
        dataset.read("order_outbox"), F.pmod(F.hash("created_at"), 2), count=2
    )
    run.play(start_outbox_relay, outbox, destination)
    appended = Destination(spark, destination, run.output).appended.read()
    return appended.select("record_key", "record_value", "log_partition", "log_offset")
