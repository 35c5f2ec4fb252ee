"""Start streaming queries with consistent trigger, checkpoint and state store settings."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatwarden.sources import topics
from chatwarden.sources.folders import Folder

# There is no watermark by default, so state is unbounded and must be kept on disk, not the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_optional_watermark(
    stream: DataFrame, time_col: str, keep_state: str | None
) -> DataFrame:
    """Add a watermark if `keep_state` is set (e.g. `"30 days"`), bounding state but losing late rows."""
    return stream.withWatermark(time_col, keep_state) if keep_state else stream


@dataclass(frozen=True)
class StreamRunner:
    """Starts a query that writes to `output`, resuming from the checkpoint at `progress`.

    With a trigger `interval` such as `"1 second"` the query keeps running. Without one, it
    processes all available data and then stops.
    """

    spark: SparkSession
    output: str
    progress: str
    interval: str | None = None

    def on_each_batch(
        self, stream: DataFrame, write_batch: Callable[[int, DataFrame], object]
    ) -> StreamingQuery:
        """Call `write_batch` with the number and rows of each micro-batch of a stateless stream.

        After a failure, the last batch is retried with the same batch number.
        """
        return self._start(
            stream.writeStream.foreachBatch(
                lambda df, batch_no: write_batch(batch_no, df)
            )
        )

    def on_each_update(
        self, stream: DataFrame, write_batch: Callable[[int, DataFrame], bool]
    ) -> StreamingQuery:
        """Pass an aggregation's updated rows to `write_batch`, which returns whether it read them."""

        def process_batch(updates: DataFrame, batch_no: int) -> None:
            if not write_batch(batch_no, updates):
                # State only advances when a batch is consumed, so force evaluation on a retry too.
                updates.write.format("noop").mode("append").save()

        return self._start(
            stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def to_files(self, stream: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet table. Spark's file sink writes each row exactly once."""
        return self._start(
            stream.writeStream.format("parquet").option("path", self.output)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        self._check_progress_fits_output()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _state_store_defaults(self.spark):
            return (
                writer.option("checkpointLocation", self.progress)
                .trigger(**trigger)
                .start()
            )

    def _check_progress_fits_output(self) -> None:
        """Raise if the checkpoint is new but the output already contains files.

        A new checkpoint numbers batches from 0, which an existing output would skip as retries.
        """
        if (
            topics.is_topic(self.output)
            or Folder(self.spark, self.progress).holds_files()
        ):
            return
        if Folder(self.spark, self.output).holds_files():
            raise FileExistsError(
                f"{self.output} was not written with progress {self.progress}"
            )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings.

    A query copies the configuration when it starts, so the session can be restored afterwards.
    """
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
