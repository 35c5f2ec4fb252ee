"""Moderation rules that are refreshed incrementally while a streaming job runs."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from chatwarden.functions.keys import pair_key
from chatwarden.operators.changelog import is_rule_table, rule_table
from chatwarden.operators.frames import lookup_join
from chatwarden.operators.verdicts import Rules
from chatwarden.operators.wordlist import WordList
from chatwarden.sources import topics
from chatwarden.sources.inputs import stream_log
from chatwarden.sources.layout import TableFiles
from chatwarden.sources.outputs import run_concurrently
from chatwarden.sources.schemas import LOG
from chatwarden.sources.scratch import new_scratch_path, workspace
from chatwarden.streaming.runner import StreamRunner

LARGE_BLOCKLIST_BYTES = 256 * 1024 * 1024


class RuleFeed:
    """A per-job rule table, updated incrementally from a source location.

    The source is a changelog (files or a topic) or another rule table. `records` and `size` (in
    bytes) describe the table as of the last `refresh`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._start_over()

    def refresh(self) -> bool:
        """Merge new source records and return whether the table was updated."""
        previous_records = self.records
        if topics.is_topic(self._location):
            runner = StreamRunner(self._spark, self._path, f"{self._path}-progress")
            log = stream_log(self._spark, self._location)
            runner.on_each_batch(
                log, lambda _, batch: self._merge(batch)
            ).awaitTermination()
        elif is_rule_table(self._spark, self._location):
            folders = rule_table(self._spark, self._location).live_folders()
            reader = self._spark.read.schema(LOG)
            self._merge_new(
                {folder.path for folder in folders},
                lambda paths: reader.parquet(*paths),
            )
        else:
            log = TableFiles.find(self._spark, self._location, LOG)
            self._merge_new(set(log.files), log.read)
        return self.records is not previous_records

    def _start_over(self) -> None:
        self._path = new_scratch_path(self._spark, "rules")
        self._table, self._loads, self._merged = (
            rule_table(self._spark, self._path),
            count(),
            set(),
        )
        self.records, self.size = self._table.stored_rows(), 0

    def _merge_new(
        self, paths: set[str], read: Callable[[Collection[str]], DataFrame]
    ) -> None:
        if not self._merged <= paths:
            # Rebuild: the source was compacted or replaced, so a tombstone may have been missed.
            for folder in self._table.live_folders():
                folder.remove()
            self._start_over()
        if new_paths := paths - self._merged:
            self._merge(read(new_paths))
            self._merged = paths

    def _merge(self, new_records: DataFrame) -> None:
        previous_folders = self._table.live_folders()
        self._table.merge(next(self._loads), new_records)
        live_sizes = {
            folder.path: folder.size() for folder in self._table.live_folders()
        }
        for folder in previous_folders:
            if folder.path not in live_sizes:
                folder.remove()
        self.records, self.size = self._table.stored_rows(), sum(live_sizes.values())


class LiveRules:
    """The blocklist and banned word list, refreshed before every micro-batch.

    A stream-static join would never see files that arrive after the query has started. The history
    is read once, when the job starts, and the word index is rebuilt only after a change.
    """

    def __init__(
        self,
        spark: SparkSession,
        block_log: str,
        word_log: str,
        large_blocklist_bytes: int = LARGE_BLOCKLIST_BYTES,
    ):
        self._spark = spark
        self._blocks = RuleFeed(spark, block_log)
        self._words = RuleFeed(spark, word_log)
        self._word_list: WordList | None = None
        self._large_blocklist_bytes = large_blocklist_bytes

    @contextmanager
    def judge(
        self,
        messages: DataFrame,
        by: Callable[[Rules, DataFrame], DataFrame] = Rules.judge,
    ) -> Iterator[DataFrame]:
        """Refresh the rules and yield the micro-batch with its moderation verdicts.

        A batch contains few sender-recipient pairs. A large blocklist is filtered to those pairs
        during the scan to avoid shuffling it for every batch.
        """
        _, words_changed = run_concurrently(
            self._spark, self._blocks.refresh, self._words.refresh
        )
        blocks = self._blocks.records
        words = self._words.records
        if words_changed or self._word_list is None:
            self._word_list = WordList.current(words)
        if self._blocks.size <= self._large_blocklist_bytes:
            yield by(Rules(blocks, words, self._word_list), messages)
            return
        with workspace(self._spark, "batch") as materialize:
            batch = materialize(messages)
            pair_keys = materialize(
                batch.select(pair_key().alias("record_key")).distinct()
            )
            matching_blocks = lookup_join(blocks, pair_keys, ["record_key"], "semi")
            yield by(Rules(matching_blocks, words, self._word_list), batch)
