"""Assign a moderation outcome to each message and derive the output tables.

A record's outcome is the first match among `empty`, `malformed`, `blocked`, `no_text`, `masked`
and `clean`. Masked and clean messages are delivered.
"""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.operators.blocking import (
    block_history,
    flag_blocked,
    flag_blocked_when_stamped,
    prefilter_by_blocks,
)
from chatwarden.operators.changelog import RuleHistory, read_current_rules
from chatwarden.operators.frames import evaluate_once
from chatwarden.operators.records import (
    EMPTY,
    MALFORMED,
    MESSAGE_LAYOUT,
    encode,
    is_valid,
)
from chatwarden.operators.wordlist import WordList
from chatwarden.sources.inputs import Dataset, read_log
from chatwarden.sources.schemas import LOG

BLOCKED = "blocked"
NO_TEXT = "no_text"
MASKED = "masked"
CLEAN = "clean"
OUTCOMES = (EMPTY, MALFORMED, BLOCKED, NO_TEXT, MASKED, CLEAN)


class Rules:
    """Moderation rules: the block and word changelogs, and the currently banned `words`.

    The `judge` methods accept stored messages or decoded log records. They keep every row and add
    `pair_key`, `outcome` and `delivered_text`, which is null unless the message is delivered.
    """

    def __init__(
        self, block_log: DataFrame, word_log: DataFrame, words: WordList | None = None
    ):
        self.block_log = block_log
        self.word_log = word_log
        self.words = words or WordList.current(word_log)

    @classmethod
    def read(cls, spark: SparkSession, block_log: str, word_log: str) -> "Rules":
        """Load the current rules from two changelogs or rule tables."""
        return cls(
            read_current_rules(spark, block_log), read_current_rules(spark, word_log)
        )

    @classmethod
    def with_history(
        cls, spark: SparkSession, block_log: str, word_log: str
    ) -> "Rules":
        """Load the full rule history, which is only available from the changelogs."""
        return cls(read_log(spark, block_log), read_log(spark, word_log))

    @classmethod
    def of(cls, dataset: Dataset) -> "Rules":
        """Load the rules from a dataset."""
        return cls(dataset.read("block_log"), dataset.read("word_log"))

    @cached_property
    def past_blocks(self) -> RuleHistory:
        """The block history of each user pair."""
        return block_history(self.block_log)

    def judge(self, messages: DataFrame, prefilter: bool = False) -> DataFrame:
        """Evaluate every message against the current rules, regardless of its timestamp.

        Masking runs before the blocklist join, so count-only jobs do not shuffle message text.
        With `prefilter`, messages from pairs that were never blocked skip that join. This reads
        the input twice, which pays off for stored messages whose text is retained.
        """
        add_blocked_flag = partial(flag_blocked, block_log=self.block_log)
        return self._judge(messages, self.words, add_blocked_flag, prefilter)

    def judge_when_stamped(
        self, messages: DataFrame, prefilter: bool = False
    ) -> DataFrame:
        """Like `judge`, but use the rules as of each message's `record_ts`."""
        add_blocked_flag = partial(flag_blocked_when_stamped, history=self.past_blocks)
        return self._judge(
            messages, WordList.when_stamped(self.word_log), add_blocked_flag, prefilter
        )

    def _judge(
        self,
        messages: DataFrame,
        words: WordList,
        add_blocked_flag: Callable[[DataFrame], DataFrame],
        prefilter: bool,
    ) -> DataFrame:
        if not prefilter:
            return _assign_outcome(add_blocked_flag(_screen_text(messages, words)))
        possibly_blocked, never_blocked = prefilter_by_blocks(messages, self.block_log)
        unblocked = _screen_text(never_blocked, words).withColumn(
            "is_blocked", F.lit(False)
        )
        return _assign_outcome(
            add_blocked_flag(_screen_text(possibly_blocked, words)).unionByName(
                unblocked
            )
        )

    def moderate(self, decoded: DataFrame) -> DataFrame:
        """Assign the same outcomes as `judge` to log records, for jobs that write message text.

        Each text passes through the blocklist join once, and only unblocked messages are masked.
        Raw values are kept only for quarantine, and original text only for the audit trail.
        """
        return _mask_unblocked(
            flag_blocked(_clear_unneeded_raw_values(decoded), self.block_log),
            self.words,
        )

    def moderate_when_stamped(self, decoded: DataFrame) -> DataFrame:
        """Like `moderate`, but use the rules as of each record's `record_ts`."""
        flagged = flag_blocked_when_stamped(
            _clear_unneeded_raw_values(decoded), self.past_blocks
        )
        return _mask_unblocked(flagged, WordList.when_stamped(self.word_log))


def _clear_unneeded_raw_values(decoded: DataFrame) -> DataFrame:
    raw_value = F.when(F.isnull("message_text"), F.col("record_value"))
    return decoded.withColumn("record_value", raw_value)


def _mask_unblocked(flagged: DataFrame, words: WordList) -> DataFrame:
    content_cols = ("record_value", "message_text")
    unblocked_content = {
        name: F.when(~F.col("is_blocked"), F.col(name)) for name in content_cols
    }
    moderated = _assign_outcome(
        _screen_text(flagged.drop("pair_key").withColumns(unblocked_content), words)
    )
    return moderated.withColumn(
        "message_text", F.when(has_outcome(MASKED), F.col("message_text"))
    )


def _screen_text(messages: DataFrame, words: WordList) -> DataFrame:
    text = F.col("message_text")
    masked = F.col("_masked")
    verdict = (
        F.when(text.isNull(), NO_TEXT).when(masked != text, MASKED).otherwise(CLEAN)
    )
    return words.mask(messages, "_masked").withColumns(
        {"_text_verdict": verdict, "_masked": F.when(masked != text, masked)}
    )


def _assign_outcome(flagged: DataFrame) -> DataFrame:
    outcome = F.when(F.col("is_blocked"), BLOCKED).otherwise(F.col("_text_verdict"))
    if "status" in flagged.columns:
        outcome = F.when(is_valid(), outcome).otherwise(F.col("status"))
    return (
        evaluate_once(flagged, "outcome", outcome)
        .withColumn(
            "delivered_text",
            F.when(is_delivered(), F.coalesce("_masked", "message_text")),
        )
        .drop("is_blocked", "_text_verdict", "_masked")
    )


def has_outcome(*outcomes: str) -> Column:
    """Return whether a moderated row has one of the given outcomes."""
    return F.col("outcome").isin(*outcomes)


def is_delivered() -> Column:
    """Return whether a moderated row is delivered to its recipient."""
    return has_outcome(MASKED, CLEAN)


def count_outcomes(*outcomes: str) -> list[Column]:
    """Return an `n_<outcome>` count expression for each outcome."""
    return [
        F.count_if(has_outcome(outcome)).alias(f"n_{outcome}") for outcome in outcomes
    ]


def delivered(moderated: DataFrame) -> DataFrame:
    """Return the delivered rows, with `message_text` replaced by the masked text."""
    return moderated.filter(is_delivered()).withColumn(
        "message_text", F.col("delivered_text")
    )


def to_delivered_log(moderated: DataFrame) -> DataFrame:
    """Encode delivered messages as log records, preserving their keys, partitions and offsets."""
    return (
        delivered(moderated)
        .withColumn("record_value", encode(MESSAGE_LAYOUT))
        .select(*LOG.names)
    )


def get_quarantined_records(moderated: DataFrame) -> DataFrame:
    """Return the raw records that cannot be moderated, with a `reason` column."""
    unusable = moderated.filter(has_outcome(MALFORMED, NO_TEXT))
    return unusable.select(*LOG.names, F.col("outcome").alias("reason"))


def find_unusable_records(decoded: DataFrame, block_log: DataFrame) -> DataFrame:
    """Return the `get_quarantined_records` rows under the current rules, skipping masking."""
    without_text = decoded.filter((F.col("status") != EMPTY) & F.isnull("message_text"))
    outcome = (
        F.when(~is_valid(), MALFORMED)
        .when(F.col("is_blocked"), BLOCKED)
        .otherwise(NO_TEXT)
    )
    return get_quarantined_records(
        flag_blocked(without_text, block_log).withColumn("outcome", outcome)
    )


def build_audit_trail(moderated: DataFrame) -> DataFrame:
    """Return the sender, original text and masked text of each masked record."""
    return moderated.filter(has_outcome(MASKED)).select(
        "log_partition",
        "log_offset",
        "message_id",
        "sender_id",
        F.col("message_text").alias("original_text"),
        F.col("delivered_text").alias("masked_text"),
    )
