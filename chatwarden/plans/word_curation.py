"""Word list curation reports: draft impact, filter evasion, accuracy and suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.text import (
    deletion_variants,
    is_single_word,
    normalise_word,
    tokens,
)
from chatwarden.operators.blocking import drop_blocked
from chatwarden.operators.changelog import active_keys, filter_keyed_records
from chatwarden.operators.frames import evaluate_once, lookup_join, top_rows
from chatwarden.operators.labels import label_messages
from chatwarden.operators.wordlist import WordList
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.scratch import frees_working_tables, materialize


def apply_drafts(entries: DataFrame, drafts: DataFrame) -> DataFrame:
    """Return the word list with the latest draft for each entry applied."""
    draft_log = filter_keyed_records(drafts).withColumnRenamed("draft_no", "log_offset")
    unchanged_entries = lookup_join(
        entries,
        draft_log.select(F.col("record_key").alias("entry")).distinct(),
        ["entry"],
        "anti",
    )
    return unchanged_entries.union(active_keys(draft_log, "entry"))


@frees_working_tables
def word_draft_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered messages and senders affected by each drafted addition or removal."""
    dataset = Dataset(spark, data_dir)
    current = WordList.current(dataset.read("word_log"))
    proposed = apply_drafts(current.entries, dataset.read("word_drafts"))
    changes = materialize(
        proposed.withColumn("change_kind", F.lit("add"))
        .union(current.entries.withColumn("change_kind", F.lit("remove")))
        .groupBy("entry")
        .agg(F.when(F.count("*") == 1, F.min("change_kind")).alias("change_kind"))
        .dropna(),
        "draft-changes",
    )
    with_matches = WordList(changes.select("entry")).with_matches(
        dataset.read("chat_messages")
    )
    affected_messages = with_matches.filter(F.size("matches") > 0)
    counts = (
        current.mask(drop_blocked(affected_messages, dataset.read("block_log")))
        .withColumn("is_clean", F.col("masked_text") == F.col("message_text"))
        .withColumn("entry", F.explode("matches"))
        .groupBy("entry")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("sender_id").alias("n_senders"),
            F.count_if("is_clean").alias("n_clean"),
        )
    )
    return changes.join(counts, "entry", "left").fillna(0)


def word_draft_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered messages whose masked text would change under the drafted word list."""
    dataset = Dataset(spark, data_dir)
    current = WordList.current(dataset.read("word_log"))
    proposed = WordList(apply_drafts(current.entries, dataset.read("word_drafts")))
    masked = proposed.mask(
        current.mask(dataset.read("chat_messages"), "current_text"), "proposed_text"
    )
    is_changed = F.col("current_text") != F.col("proposed_text")
    changed_messages = evaluate_once(masked, "differs", is_changed).filter("differs")
    return drop_blocked(changed_messages, dataset.read("block_log")).select(
        "message_no", "current_text", "proposed_text"
    )


def _unlisted_vocabulary(messages: DataFrame, word_list: WordList) -> DataFrame:
    vocabulary = messages.select(
        F.explode(tokens("message_text")).alias("token")
    ).distinct()
    return vocabulary.join(word_list.listed_tokens(), "token", "anti")


def _get_delivered_token_occurrences(
    dataset: Dataset, spellings: DataFrame
) -> DataFrame:
    """Return one row per occurrence of a `token` from `spellings` in a delivered message."""
    occurrences = dataset.read("chat_messages").select(
        "message_no",
        "sender_id",
        "recipient_id",
        F.explode(tokens("message_text")).alias("token"),
    )
    matched = lookup_join(
        occurrences, spellings.select("token").distinct(), ["token"], "semi"
    )
    return drop_blocked(matched, dataset.read("block_log"))


@frees_working_tables
def word_disguises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that evade an entry with homoglyphs, digits, underscores or repeated letters."""
    dataset = Dataset(spark, data_dir)
    word_list = WordList.current(dataset.read("word_log"))
    entries = word_list.entries.filter(is_single_word("entry")).withColumn(
        "shape", normalise_word("entry")
    )
    vocabulary = _unlisted_vocabulary(dataset.read("chat_messages"), word_list)
    normalised_tokens = evaluate_once(vocabulary, "shape", normalise_word("token"))
    matched_tokens = lookup_join(normalised_tokens, entries, ["shape"], "inner")
    spellings = materialize(matched_tokens.select("entry", "token"), "disguises")
    usage = (
        _get_delivered_token_occurrences(dataset, spellings)
        .groupBy("token")
        .agg(
            F.count("*").alias("n_uses"),
            F.count_distinct("message_no").alias("n_messages"),
        )
    )
    return spellings.join(usage, "token").select(
        "entry", "token", "n_uses", "n_messages"
    )


@frees_working_tables
def word_near_spellings(
    spark: SparkSession, data_dir: str, min_length: int = 5
) -> DataFrame:
    """Find candidate entries: delivered words at edit distance 1 from a banned word."""
    dataset = Dataset(spark, data_dir)
    word_list = WordList.current(dataset.read("word_log"))
    entries = word_list.entries.filter(
        is_single_word("entry") & (F.length("entry") >= min_length)
    )
    # A token explodes into one variant per character, so drop tokens too long to match any entry.
    max_entry_length = entries.agg(F.max(F.length(F.lower("entry")))).scalar()
    vocabulary = _unlisted_vocabulary(dataset.read("chat_messages"), word_list).filter(
        F.length("token").between(min_length - 1, max_entry_length + 1)
    )
    fuzzy_matches = lookup_join(
        vocabulary.withColumn("variant", F.explode(deletion_variants("token"))),
        entries.withColumn("variant", F.explode(deletion_variants(F.lower("entry")))),
        ["variant"],
        "inner",
        condition=F.levenshtein(F.lower("entry"), "token") == 1,
    )
    spellings = materialize(
        fuzzy_matches.select("entry", "token").distinct(), "near-spellings"
    )
    usage = (
        _get_delivered_token_occurrences(dataset, spellings)
        .groupBy("token")
        .agg(
            F.count("*").alias("n_uses"),
            F.count_distinct("sender_id").alias("n_senders"),
        )
    )
    return spellings.join(usage, "token").select(
        "entry", "token", "n_uses", "n_senders"
    )


def _read_labelled_messages(dataset: Dataset) -> DataFrame:
    messages = label_messages(
        dataset.read("chat_messages"), dataset.read("message_reviews")
    )
    return messages.withColumn("is_abusive", F.col("label") == 1)


def word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each banned entry against moderator labels."""
    dataset = Dataset(spark, data_dir)
    word_list = WordList.current(dataset.read("word_log"))
    messages = _read_labelled_messages(dataset)
    total_abusive = messages.agg(F.count_if("is_abusive")).scalar()
    counts = (
        word_list.matches(messages)
        .groupBy("entry")
        .agg(
            F.count("*").alias("n_matched"), F.count_if("is_abusive").alias("n_abusive")
        )
    )
    return (
        word_list.entries.join(counts, "entry", "left")
        .fillna(0)
        .withColumn("hit_precision", F.try_divide("n_abusive", "n_matched"))
        .withColumn("hit_recall", F.try_divide("n_abusive", total_abusive))
    )


def word_suggestions(
    spark: SparkSession, data_dir: str, top: int = 100, min_senders: int = 3
) -> DataFrame:
    """Return the `top` unlisted words by lift in messages that moderators labelled abusive."""
    dataset = Dataset(spark, data_dir)
    is_abusive = F.col("is_abusive")
    messages = _read_labelled_messages(dataset).filter(F.isnotnull("message_text"))
    total_abusive, total_harmless = messages.agg(
        F.count_if(is_abusive), F.count_if(~is_abusive)
    ).first()
    candidates = (
        messages.withColumn(
            "token", F.explode(F.array_distinct(tokens("message_text")))
        )
        .groupBy("token")
        .agg(
            F.count_if(is_abusive).alias("n_abusive"),
            F.count_if(~is_abusive).alias("n_harmless"),
            F.count_distinct(F.when(is_abusive, F.col("sender_id"))).alias("n_senders"),
        )
        .filter(F.col("n_senders") >= min_senders)
        .join(
            WordList.current(dataset.read("word_log")).listed_tokens(), "token", "anti"
        )
    )
    smoothed_abusive = F.col("n_abusive") + 1
    smoothed_harmless = F.col("n_harmless") + 1
    # 26 decimal places distinguish any two ratios of counts below a trillion; a double would not.
    order_by = [
        (-smoothed_abusive).cast("decimal(38,26)")
        / smoothed_harmless.cast("decimal(12,0)"),
        "token",
    ]
    lift = (smoothed_abusive / (total_abusive + 2)) / (
        smoothed_harmless / (total_harmless + 2)
    )
    return top_rows(candidates, order_by, top, "rank_no").select(
        "token", "rank_no", "n_abusive", "n_harmless", lift.alias("lift")
    )
