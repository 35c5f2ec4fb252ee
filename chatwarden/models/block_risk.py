"""Predict which senders will be blocked, based on their past behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.functions.times import WEEK, timestamp_literal, add_micros
from chatwarden.models.training import (
    fit_and_save,
    save_evaluation_metrics,
    with_probability,
)
from chatwarden.operators.blocking import parse_unambiguous_keys
from chatwarden.operators.changelog import is_rule_enabled
from chatwarden.operators.verdicts import Rules
from chatwarden.plans.conduct import aggregate_sender_activity
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.outputs import replace_tables
from chatwarden.sources.scratch import new_scratch_path, temporary_table

_COUNTS = (
    "n_messages",
    "n_recipients",
    "n_blocked",
    "n_masked",
    "n_blockers",
    "n_new_blockers",
)
_FEATURES = [*(f"log_{name}" for name in _COUNTS), "masked_share"]

# Pseudo-count of clean messages added to the denominator of `masked_share`.
_SMOOTHING = 5


def block_risk_model(
    spark: SparkSession,
    data_dir: str,
    cut: str = "2026-03-16",
    output: str | None = None,
) -> DataFrame:
    """Predict each sender's probability of being blocked at or after `cut`, from earlier rows only.

    The model is trained on features as of one week before `cut`, labelled with the blocks in that
    week, and then scores all behaviour before `cut`. The `model`, the `scores` and their `quality`
    metrics, evaluated against later blocks, are written under `output`.
    """
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "risk-model")
    cutoff = timestamp_literal(cut)
    train_cutoff = add_micros(cutoff, -WEEK)
    before_cutoff = F.col("record_ts") < cutoff
    block_log = dataset.read("block_log")
    rules = Rules(
        block_log.filter(before_cutoff), dataset.read("word_log").filter(before_cutoff)
    )
    replayed = rules.judge_when_stamped(
        dataset.read("chat_messages").filter(before_cutoff)
    )
    outcomes = replayed.select("sender_id", "recipient_id", "record_ts", "outcome")
    with temporary_table(outcomes, "judged") as moderated:
        train_features = _build_features(moderated, rules.block_log, train_cutoff)
        with temporary_table(
            _with_label(train_features, rules.block_log, train_cutoff), "examples"
        ) as train_df:
            model = fit_and_save(
                _build_pipeline(),
                train_df,
                dict.fromkeys(_FEATURES, F.lit(0.0)),
                output,
            )
        predictions = with_probability(
            model, _build_features(moderated, rules.block_log, cutoff), "risk"
        )
        scores = replace_tables(
            output, scores=predictions.select("sender_id", "n_messages", "risk")
        )
    save_evaluation_metrics(_with_label(scores, block_log, cutoff), "risk", output)
    return scores


def _build_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.05, tol=1e-4, maxIter=1000)]
    )


def _blocks_against_senders(block_log: DataFrame) -> DataFrame:
    blocks = parse_unambiguous_keys(block_log.filter(is_rule_enabled()), "record_key")
    return blocks.withColumnRenamed("blocked_id", "sender_id")


def _build_features(
    moderated: DataFrame, block_log: DataFrame, cutoff: Column
) -> DataFrame:
    """Build point-in-time features for each sender from records strictly before `cutoff`."""
    before_cutoff = F.col("record_ts") < cutoff
    blocker_counts = (
        _blocks_against_senders(block_log.filter(before_cutoff))
        .groupBy("sender_id", "blocker_id")
        .agg((F.max("record_ts") >= add_micros(cutoff, -WEEK)).alias("is_new"))
        .groupBy("sender_id")
        .agg(
            F.count("*").alias("n_blockers"),
            F.count_if("is_new").alias("n_new_blockers"),
        )
    )
    return (
        aggregate_sender_activity(moderated.filter(before_cutoff))
        .join(blocker_counts, "sender_id", "left")
        .fillna(0)
        .withColumns({f"log_{name}": F.log1p(name) for name in _COUNTS})
        .withColumn(
            "masked_share", F.col("n_masked") / (F.col("n_messages") + _SMOOTHING)
        )
    )


def _with_label(senders: DataFrame, block_log: DataFrame, cutoff: Column) -> DataFrame:
    """Add `label`: 1 if a block against the sender was logged at or after `cutoff`, else 0."""
    blocked = _blocks_against_senders(block_log.filter(F.col("record_ts") >= cutoff))
    labels = blocked.select("sender_id", F.lit(1).alias("label")).distinct()
    return senders.join(labels, "sender_id", "left").fillna(0, "label")
