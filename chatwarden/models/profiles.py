"""Cluster senders into behaviour profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.operators.convergence import require_convergence
from chatwarden.operators.verdicts import Rules
from chatwarden.plans.conduct import aggregate_sender_activity
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.scratch import frees_working_tables, materialize

_TRAITS = ("log_messages", "log_recipients", "blocked_share", "masked_share")

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_STARTS = 2
# Convergence threshold: the maximum centroid movement, in standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 1000


@frees_working_tables
def sender_profiles(
    spark: SparkSession, data_dir: str, profiles: int = 5, min_messages: int = 10
) -> DataFrame:
    """Cluster active senders by behaviour to separate bulk senders and harassers from the rest."""
    dataset = Dataset(spark, data_dir)
    n_messages = F.col("n_messages")
    senders = materialize(
        aggregate_sender_activity(
            Rules.of(dataset).judge(dataset.read("chat_messages"))
        )
        .filter(n_messages >= min_messages)
        .select(
            "sender_id",
            F.log(n_messages).alias("log_messages"),
            F.log(1 + F.col("n_recipients")).alias("log_recipients"),
            (F.col("n_blocked") / n_messages).alias("blocked_share"),
            (F.col("n_masked") / n_messages).alias("masked_share"),
        ),
        "senders",
    )
    if senders.isEmpty():
        return senders.withColumn("profile_no", F.lit(0))
    scaled = _with_standard_scores(senders)
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=profiles, solver="row", tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
    models = [kmeans.setSeed(seed).fit(scaled) for seed in range(_STARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    require_convergence("k-means", best_model.summary.numIter, _MAX_ITERATIONS)
    return best_model.setPredictionCol("profile_no").transform(scaled).drop("features")


def _with_standard_scores(senders: DataFrame) -> DataFrame:
    """Add `features`, standardised to mean 0 and variance 1. Constant features are set to 0."""
    moments = senders.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _TRAITS)
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_TRAITS, moments, strict=True)
    ]
    return senders.withColumn("features", array_to_vector(F.array(*z_scores)))
