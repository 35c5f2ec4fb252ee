"""Unsupervised discovery of unlisted words that are used like banned words.

A code word co-occurs with the banned words it replaces, both in the same messages and from the same
senders. Both signals are measured as a density of banned words, which needs only per-message and
per-sender aggregates and avoids generating word pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.keys import fingerprint
from chatwarden.functions.text import tokens
from chatwarden.operators.frames import evaluate_once, lookup_join, top_rows
from chatwarden.operators.wordlist import WordList
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.scratch import frees_working_tables, materialize

# Pseudo-counts that smooth densities towards the global mean, so rare words and low-volume senders
# do not score highly by chance.
_WORD_PRIOR_TEXTS = 30
_SENDER_PRIOR_TEXTS = 5


@frees_working_tables
def code_word_discovery(
    spark: SparkSession, data_dir: str, top: int = 100, min_senders: int = 3
) -> DataFrame:
    """Return the `top` unlisted words whose usage most resembles that of banned words.

    `context_lift` is the density of banned entries in texts containing the word, relative to all
    texts. `author_lift` is the same ratio for the other texts of the senders who use it. `score` is
    their geometric mean, so a word must score highly on both.
    """
    dataset = Dataset(spark, data_dir)
    word_list = WordList.current(dataset.read("word_log"))
    texts = materialize(
        _distinct_texts(dataset.read("chat_messages"), word_list), "texts"
    )
    (mean_density,) = texts.agg(F.zeroifnull(F.avg("density"))).first()

    def compute_lift(density_col: str) -> Column:
        smoothed = (F.sum(density_col) + _WORD_PRIOR_TEXTS * mean_density) / (
            F.count("*") + _WORD_PRIOR_TEXTS
        )
        return F.round(F.try_divide(smoothed, F.lit(mean_density)), 6)

    # Exclude the tokens of banned phrases: they are already known and trivially co-occur with them.
    banned_tokens = word_list.entries.select(F.explode(tokens("entry")).alias("token"))
    candidates = (
        _with_author_density(texts, mean_density)
        .withColumn("token", F.explode("tokens"))
        .groupBy("token")
        .agg(
            F.count("*").alias("n_texts"),
            F.count_distinct("sender_id").alias("n_senders"),
            compute_lift("density").alias("context_lift"),
            compute_lift("author_density").alias("author_lift"),
        )
        .join(banned_tokens, "token", "anti")
        .withColumn("score", F.sqrt(F.col("context_lift") * F.col("author_lift")))
        .filter(
            (F.col("n_senders") >= min_senders)
            & (F.least("context_lift", "author_lift") > 1)
        )
    )
    return top_rows(candidates, [-F.col("score"), "token"], top, "rank_no")


def _distinct_texts(messages: DataFrame, word_list: WordList) -> DataFrame:
    """Return `(tokens, sender_id, density)`, deduplicated by token set so bulk sends count once."""
    valid_messages = messages.dropna(subset=["sender_id", "message_text"])
    token_set = F.sort_array(F.array_distinct(tokens("message_text")))
    density = F.least(F.size("matches") / F.size("tokens"), F.lit(1.0))
    text_struct = F.struct("tokens", "sender_id", density.alias("density"))
    return (
        evaluate_once(word_list.with_matches(valid_messages), "tokens", token_set)
        .filter(F.size("tokens") > 1)
        .groupBy(fingerprint(F.array_join("tokens", " ")))
        .agg(F.min_by(text_struct, "message_no").alias("first_copy"))
        .select("first_copy.*")
    )


def _with_author_density(texts: DataFrame, mean_density: float) -> DataFrame:
    """Add `author_density`: the smoothed density of banned entries in the sender's other texts."""
    author_stats = texts.groupBy("sender_id").agg(
        F.sum("density").alias("author_total"), F.count("*").alias("author_texts")
    )
    smoothed_total = (
        F.col("author_total") - F.col("density") + _SENDER_PRIOR_TEXTS * mean_density
    )
    return lookup_join(texts, author_stats, ["sender_id"]).withColumn(
        "author_density",
        smoothed_total / (F.col("author_texts") - 1 + _SENDER_PRIOR_TEXTS),
    )
