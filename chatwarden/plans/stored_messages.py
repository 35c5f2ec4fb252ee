"""Moderation of stored, typed messages and the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.keys import fingerprint
from chatwarden.operators.blocking import drop_blocked, with_pair_key
from chatwarden.operators.bloom import split_by_bloom_filter
from chatwarden.operators.changelog import deciding_records, is_rule_enabled
from chatwarden.operators.frames import evaluate_once, lookup_join
from chatwarden.operators.verdicts import Rules, delivered
from chatwarden.operators.wordlist import WordList
from chatwarden.plans.loads import SECOND_LOAD_FROM, split_loads
from chatwarden.sources.inputs import Dataset, read_table
from chatwarden.sources.outputs import (
    MergedTable,
    promote_committed_folders,
    replace_tables,
)
from chatwarden.sources.schemas import (
    BIGINT,
    CHAT_MESSAGES,
    STRING,
    TIMESTAMP,
    schema_of,
)
from chatwarden.sources.scratch import new_scratch_path, temporary_table

INBOX = schema_of(
    recipient_id=STRING,
    sender_id=STRING,
    n_delivered=BIGINT,
    last_message_no=BIGINT,
    last_ts=TIMESTAMP,
    last_text=STRING,
)


def block_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair key, raw block flag and blocked status of every stored message."""
    data = Dataset(spark, data_dir)
    flags = deciding_records(data.read("block_log")).select(
        F.col("record_key").alias("pair_key"), F.col("record_value").alias("block_flag")
    )
    return lookup_join(
        with_pair_key(data.read("chat_messages")), flags, ["pair_key"]
    ).select(
        "message_no",
        "pair_key",
        "block_flag",
        is_rule_enabled("block_flag").alias("is_blocked"),
    )


def mask_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace banned entries with asterisks in every stored message, including blocked ones."""
    data = Dataset(spark, data_dir)
    messages = data.read("chat_messages").drop("record_ts")
    return WordList.current(data.read("word_log")).mask(messages, "message_text")


def audit_masking(
    spark: SparkSession, chat_messages: str, block_log: str, word_log: str, output: str
) -> DataFrame:
    """Write the original and masked text of each altered, delivered message to `<output>/audit`."""
    rules = Rules.read(spark, block_log, word_log)
    masked = rules.words.mask(read_table(spark, chat_messages, CHAT_MESSAGES))
    changed = evaluate_once(masked, "masked_text").filter("masked_text != message_text")
    audit = drop_blocked(changed, rules.block_log).select(
        "message_no",
        "message_id",
        "sender_id",
        F.col("message_text").alias("original_text"),
        "masked_text",
    )
    return replace_tables(output, audit=audit)


def censorship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, sender, original and masked text of delivered messages changed by masking."""
    return audit_masking(
        spark, *_input_locations(spark, data_dir), new_scratch_path(spark, "audit")
    )


def deliver_as_stamped(
    spark: SparkSession, chat_messages: str, block_log: str, word_log: str, output: str
) -> DataFrame:
    """Write `<output>/delivered`, applying the rules in effect at each message's timestamp."""
    messages = read_table(spark, chat_messages, CHAT_MESSAGES)
    rules = Rules.with_history(spark, block_log, word_log)
    moderated = rules.judge_when_stamped(messages, prefilter=True)
    return replace_tables(
        output, delivered=delivered(moderated).select(*CHAT_MESSAGES.names)
    )


def remoderate(
    spark: SparkSession, chat_messages: str, block_log: str, word_log: str, output: str
) -> DataFrame:
    """Reapply the current rules and merge the differences into `<output>/delivered`.

    The inserts, updates and deletes are written to `<output>/changes` and returned. Masking starts
    from the original texts, so removing a ban restores the word. All messages are compared by
    fingerprint, so that only the texts of those that may have changed are shuffled.
    """
    promote_committed_folders(spark, output)
    stored = read_table(spark, f"{output}/delivered", CHAT_MESSAGES)
    messages = read_table(spark, chat_messages, CHAT_MESSAGES)
    desired = delivered(
        Rules.read(spark, block_log, word_log).judge(messages, prefilter=True)
    )
    with temporary_table(
        _find_changed_message_numbers(stored, desired), "changed"
    ) as changed_keys:
        old, _ = split_by_bloom_filter(stored, changed_keys, "message_no")
        new, _ = split_by_bloom_filter(desired, changed_keys, "message_no")
        changes = replace_tables(output, changes=_diff_messages(old, new))
    if not changes.isEmpty():
        candidates, unmatched = split_by_bloom_filter(stored, changes, "message_no")
        unchanged = unmatched.unionByName(
            candidates.join(changes, "message_no", "anti")
        )
        upserts = changes.filter(F.col("change_kind") != "delete").withColumn(
            "message_text", F.col("new_text")
        )
        replace_tables(
            output, delivered=unchanged.union(upserts.select(*unchanged.columns))
        )
    return changes


def _find_changed_message_numbers(stored: DataFrame, desired: DataFrame) -> DataFrame:
    digest = {"message_text": fingerprint("message_text")}
    return _diff_messages(
        stored.withColumns(digest), desired.withColumns(digest)
    ).select("message_no")


def _diff_messages(stored: DataFrame, desired: DataFrame) -> DataFrame:
    old = stored.select("message_no", F.col("message_text").alias("old_text"))
    new = desired.select(*CHAT_MESSAGES.names).withColumnRenamed(
        "message_text", "new_text"
    )
    change_kind = (
        F.when(F.isnull("old_text"), "insert")
        .when(F.isnull("new_text"), "delete")
        .otherwise("update")
    )
    return (
        new.join(old, "message_no", "full")
        .filter(~F.col("old_text").eqNullSafe(F.col("new_text")))
        .withColumn("change_kind", change_kind)
    )


def remoderation_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes needed to align previously delivered messages with the current rules."""
    paths = [
        *_input_locations(spark, data_dir),
        new_scratch_path(spark, "remoderation"),
    ]
    deliver_as_stamped(spark, *paths)
    return remoderate(spark, *paths).select(
        "message_no", "change_kind", "old_text", "new_text"
    )


class Inbox:
    """Keeps the delivered message count and latest message per recipient and sender."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, INBOX, _merge_inbox_rows)

    def merge(self, load: int, messages: DataFrame, rules: Rules) -> None:
        """Moderate and upsert a numbered load of stored messages; a repeated load is skipped."""
        valid_messages = messages.dropna(subset=["recipient_id", "sender_id"])
        upserts = delivered(rules.judge(valid_messages)).select(
            "recipient_id",
            "sender_id",
            F.lit(1).cast("bigint").alias("n_delivered"),
            F.col("message_no").alias("last_message_no"),
            F.col("record_ts").alias("last_ts"),
            F.col("message_text").alias("last_text"),
        )
        self._table.merge(load, upserts)

    def read(self) -> DataFrame:
        """Return the inbox as of the latest merged load."""
        return self._table.read()


def _merge_inbox_rows(lines: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_ts", "last_message_no", "last_text"))
    return (
        lines.groupBy("recipient_id", "sender_id")
        .agg(F.sum("n_delivered").alias("n_delivered"), latest.alias("latest"))
        .select("*", "latest.*")
        .select(*INBOX.names)
    )


def upsert_inbox(
    spark: SparkSession,
    chat_messages: str,
    block_log: str,
    word_log: str,
    output: str,
    load: int,
) -> None:
    """Merge one numbered load of stored messages into the inbox table at `output`."""
    messages = read_table(spark, chat_messages, CHAT_MESSAGES)
    Inbox(spark, output).merge(load, messages, Rules.read(spark, block_log, word_log))


def inbox_upsert(
    spark: SparkSession, data_dir: str, cut: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert the messages in two loads split at `cut` and return each recipient's inbox."""
    data = Dataset(spark, data_dir)
    inbox = Inbox(spark, new_scratch_path(spark, "inbox"))
    rules = Rules.of(data)
    for load, messages in enumerate(split_loads(data.read("chat_messages"), cut)):
        inbox.merge(load, messages, rules)
    return inbox.read()


def _input_locations(spark: SparkSession, data_dir: str) -> list[str]:
    return Dataset(spark, data_dir).paths("chat_messages", "block_log", "word_log")
