"""Replay stored tables to a streaming job in batches to simulate incoming data.

This shows what a job would have produced over recorded traffic, including restarts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatwarden.functions.times import timestamp_literal
from chatwarden.sources.folders import Folder
from chatwarden.sources.scratch import new_scratch_path


def batch_index_by_time(cutoffs: Sequence[str]) -> Column:
    """Return a row's batch index: the number of ISO-8601 `cutoffs` at or before its `record_ts`."""
    return sum(
        ((F.col("record_ts") >= timestamp_literal(ts)).cast("int") for ts in cutoffs),
        F.lit(0),
    )


class Playback:
    """Replays rows unchanged to `path` in `count` input batches, indexed from 0."""

    def __init__(self, rows: DataFrame, batch_index: Column, count: int):
        root = new_scratch_path(rows.sparkSession, "playback")
        self.path = f"{root}/arrived"
        self.count = count
        self._rows = rows
        self._waiting = f"{root}/waiting"
        rows.withColumn("instalment", batch_index).write.parquet(
            self._waiting, partitionBy="instalment"
        )

    @classmethod
    def in_halves(cls, rows: DataFrame, order_col: Column) -> "Playback":
        """Split rows into two batches at the approximate median of `order_col`, lower half first."""
        return cls.in_parts(rows, order_col, 2)

    @classmethod
    def in_parts(cls, rows: DataFrame, order_col: Column, count: int) -> "Playback":
        """Split rows into `count` batches of roughly equal size, ordered by `order_col`."""
        quantiles = [i / count for i in range(1, count)]
        (cutoffs,) = rows.agg(F.percentile_approx(order_col, quantiles, 100)).first()
        return cls(
            rows,
            sum(
                ((order_col > cutoff).cast("int") for cutoff in cutoffs or []), F.lit(0)
            ),
            count,
        )

    @classmethod
    def by_time(cls, rows: DataFrame, cutoffs: Sequence[str]) -> "Playback":
        """Split rows by `record_ts` at the ascending `cutoffs`, with a final batch for the rest."""
        return cls(rows, batch_index_by_time(cutoffs), len(cutoffs) + 1)

    def deliver(self, batch_index: int) -> None:
        """Publish one staged batch to `path` in a single directory move."""
        spark = self._rows.sparkSession
        partition_name = f"instalment={batch_index}"
        staged_folder = Folder(spark, f"{self._waiting}/{partition_name}")
        if not staged_folder.exists():
            self._rows.limit(0).write.parquet(staged_folder.path)
        staged_folder.move_to(Folder(spark, f"{self.path}/{partition_name}"))


@dataclass(frozen=True)
class TrialRun:
    """Runs a streaming job over stored tables with fresh output and checkpoint locations."""

    spark: SparkSession
    output: str
    progress: str

    @classmethod
    def named(cls, spark: SparkSession, label: str) -> "TrialRun":
        """Create a run with its output and checkpoint in the shared scratch space."""
        root = new_scratch_path(spark, label)
        return cls(spark, f"{root}/output", f"{root}/progress")

    def play(
        self, start_job: Callable[..., StreamingQuery], *inputs: Playback | str
    ) -> str:
        """Run a job to the end of its inputs, and return its output location.

        `start_job` takes the session followed by the input, output and checkpoint locations. The
        job stops after each input batch and restarts from its checkpoint for the next.
        """
        playbacks = [source for source in inputs if isinstance(source, Playback)]
        locations = [
            source.path if source in playbacks else source for source in inputs
        ]
        for batch_index in range(
            max((playback.count for playback in playbacks), default=1)
        ):
            for playback in playbacks:
                playback.deliver(batch_index)
            start_job(
                self.spark, *locations, self.output, self.progress
            ).awaitTermination()
        return self.output

    def play_live(
        self, start_job: Callable[..., StreamingQuery], *inputs: Playback | str
    ) -> str:
        """Run a job like `play`, but keep it running and restart only before the last input batch.

        Within each batch, the first input arrives after the others.
        """
        playbacks = [source for source in inputs if isinstance(source, Playback)]
        locations = [
            source.path if source in playbacks else source for source in inputs
        ]
        start_query = partial(
            start_job, self.spark, *locations, self.output, self.progress
        )

        def deliver_batch(batch_index: int) -> None:
            for playback in reversed(playbacks):
                playback.deliver(batch_index)

        first, *middle, last = range(playbacks[0].count)
        deliver_batch(first)
        query = start_query(interval="0 seconds")
        try:
            query.processAllAvailable()
            for batch_index in middle:
                deliver_batch(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
        deliver_batch(last)
        start_query().awaitTermination()
        return self.output
