"""Abuse classifier for chat messages, including abuse that the word list misses."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.text import tokens
from chatwarden.functions.times import timestamp_literal
from chatwarden.models.training import (
    fit_and_save,
    save_evaluation_metrics,
    with_probability,
)
from chatwarden.operators.labels import label_messages
from chatwarden.operators.wordlist import WordList
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.outputs import replace_tables
from chatwarden.sources.scratch import new_scratch_path, temporary_table

# L2 regularisation strength; divided by the example count, so it weakens as labels accumulate.
_PENALTY = 2.0


def with_terms(messages: DataFrame, word_list: WordList) -> DataFrame:
    """Add the model's `terms` input column: the tokens, the sender, and a word list match flag."""
    metadata_terms = F.array(
        F.concat(F.lit("from:"), "sender_id"), F.when(F.size("matches") > 0, "listed:")
    )
    terms = F.concat(tokens("message_text"), F.array_compact(metadata_terms))
    return word_list.with_matches(messages).withColumn("terms", terms)


def _build_pipeline(n_examples: int, n_features: int) -> Pipeline:
    hashing = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    regression = LogisticRegression(
        regParam=_PENALTY / max(n_examples, 1),
        standardization=False,
        maxIter=1000,
        tol=1e-4,
    )
    return Pipeline(stages=[hashing, regression])


def abuse_classifier(
    spark: SparkSession,
    data_dir: str,
    cut: str = "2026-03-23",
    output: str | None = None,
    n_features: int = 2**16,
) -> DataFrame:
    """Train on messages before `cut` and return the abuse probability of those at or after it.

    Fits a logistic regression using moderator verdicts as labels. The `model`, the `scores` and
    their holdout `quality` metrics are written under `output`. Terms are hashed into `n_features`
    buckets regardless of the label count; increase it for a large vocabulary. Training stops when
    the relative change in loss falls below 1e-4.
    """
    data = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "abuse-model")
    word_list = WordList.current(data.read("word_log"))
    reviews = data.read("message_reviews")
    messages = data.read("chat_messages").filter(F.isnotnull("message_text"))
    is_train = F.col("record_ts") < timestamp_literal(cut)
    train_df = with_terms(
        label_messages(messages.filter(is_train), reviews), word_list
    ).select("label", "terms")
    with temporary_table(train_df, "examples") as examples:
        empty_features = {"terms": F.array().cast("array<string>")}
        model = fit_and_save(
            _build_pipeline(examples.count(), n_features),
            examples,
            empty_features,
            output,
        )
    scored = with_probability(
        model, with_terms(messages.filter(~is_train), word_list), "abuse_score"
    )
    scores = replace_tables(output, scores=scored.select("message_no", "abuse_score"))
    save_evaluation_metrics(label_messages(scores, reviews), "abuse_score", output)
    return scores
