"""Shared helpers for fitting, saving, scoring and evaluating supervised models."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatwarden.operators.convergence import require_convergence
from chatwarden.sources.outputs import replace_folders, replace_tables

logger = logging.getLogger(__name__)


def fit_and_save(
    pipeline: Pipeline,
    train_df: DataFrame,
    default_features: dict[str, Column],
    output: str,
) -> PipelineModel:
    """Fit a classifier on `train_df`, save it to `<output>/model`, and return the reloaded model.

    One synthetic row per `label`, with the values in `default_features`, acts as a prior, so the
    model is defined even if the training data is empty or has only one class. Raises
    `ConvergenceError` if the last stage reaches its iteration limit.
    """
    spark = train_df.sparkSession
    prior_df = (
        spark.range(2, numPartitions=1).toDF("label").withColumns(default_features)
    )
    model = pipeline.fit(train_df.select(*prior_df.columns).unionByName(prior_df))
    classifier = model.stages[-1]
    require_convergence(
        "training", classifier.summary.totalIterations, classifier.getMaxIter()
    )
    replace_folders(spark, output, model=model.save)
    return PipelineModel.load(f"{output}/model")


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of label 1 as `output_col`."""
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def save_evaluation_metrics(holdout_df: DataFrame, score_col: str, output: str) -> None:
    """Evaluate `score_col` against `label` on held-out rows and write `<output>/quality`.

    ROC AUC is null unless both classes are present.
    """
    label = F.col("label")
    n_rows, n_positive, brier_score = holdout_df.agg(
        F.count("*"), F.count_if(label == 1), F.avg((F.col(score_col) - label) ** 2)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
    roc_auc = evaluator.evaluate(holdout_df) if 0 < n_positive < n_rows else None
    logger.info(
        "%s on %d held-out rows: area under the ROC curve %s",
        score_col,
        n_rows,
        roc_auc,
    )
    metrics = holdout_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(n_positive).cast("bigint").alias("n_positive"),
        F.lit(roc_auc).cast("double").alias("roc_auc"),
        F.lit(brier_score).cast("double").alias("brier_score"),
    )
    replace_tables(output, quality=metrics)
