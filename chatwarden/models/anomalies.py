"""Detect daily anomalies in sender behaviour.

Each active day of a sender is compared with a baseline built from their previous active days. With
little history the baseline relies on a population prior and has high uncertainty, which decreases
as days accumulate. All deviations are reported as z-scores.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chatwarden.functions.times import utc_day
from chatwarden.operators.verdicts import Rules
from chatwarden.plans.conduct import aggregate_sender_activity
from chatwarden.sources.inputs import Dataset
from chatwarden.sources.scratch import frees_working_tables, materialize

# Weight of the population prior in a sender's mean, variance and masking rate.
_MEAN_PRIOR_DAYS = 1
_VARIANCE_PRIOR_DAYS = 4
_RATE_PRIOR_MESSAGES = 10
# Variance floor, so small changes in a uniform population do not produce extreme z-scores.
_MIN_VARIANCE = 0.1

# High volume alone does not indicate a hijack: recipient count or masking rate must also rise.
_MIN_SUPPORTING_DEVIATION = 3.0


@frees_working_tables
def sender_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.5, min_days: int = 2
) -> DataFrame:
    """Return the days whose volume, recipient count and masking rate suggest a hijacked account.

    `anomaly_score` combines the positive parts of the three z-scores and must reach `threshold`.
    A sender needs at least `min_days` previous active days. The same word list is applied to all
    days, so a newly banned word does not trigger an anomaly.
    """
    dataset = Dataset(spark, data_dir)
    moderated = Rules.of(dataset).judge(dataset.read("chat_messages"))
    daily_activity = aggregate_sender_activity(
        moderated.withColumn("record_day", utc_day("record_ts")), "record_day"
    )
    scored = _with_deviations(
        materialize(daily_activity.drop("n_blocked"), "sender-days")
    )
    positive_z = [
        F.greatest(name, F.lit(0.0)) for name in ("volume_z", "audience_z", "masking_z")
    ]
    return scored.withColumn(
        "anomaly_score", F.sqrt(sum(z * z for z in positive_z))
    ).filter(
        (F.col("n_earlier_days") >= min_days)
        & (F.col("anomaly_score") >= threshold)
        & (F.greatest("audience_z", "masking_z") >= _MIN_SUPPORTING_DEVIATION)
    )


def _previous_days_window() -> WindowSpec:
    # Each sender has one row per day, so window partitions stay small even for bots.
    window = Window.partitionBy("sender_id").orderBy("record_day")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_over_previous_days(value: Column | str) -> Column:
    return F.coalesce(F.sum(value).over(_previous_days_window()), F.lit(0))


def _with_deviations(daily_activity: DataFrame) -> DataFrame:
    volume_moments, audience_moments, masking_rate = daily_activity.agg(
        _log_moments("n_messages"),
        _log_moments("n_recipients"),
        (F.zeroifnull(F.sum("n_masked")) + 1) / (F.zeroifnull(F.sum("n_messages")) + 2),
    ).first()
    expected_messages, volume_z = _count_baseline("n_messages", *volume_moments)
    expected_recipients, audience_z = _count_baseline("n_recipients", *audience_moments)
    expected_masked_share, masking_z = _masking_baseline(masking_rate)
    return daily_activity.withColumns(
        {
            "n_earlier_days": F.count("*").over(_previous_days_window()),
            "usual_messages": expected_messages,
            "usual_recipients": expected_recipients,
            "usual_masked_share": expected_masked_share,
            "volume_z": volume_z,
            "audience_z": audience_z,
            "masking_z": masking_z,
        }
    )


def _log_moments(count_col: str) -> Column:
    variance = F.greatest(F.var_pop(F.log1p(count_col)), F.lit(_MIN_VARIANCE))
    return F.struct(F.zeroifnull(F.avg(F.log1p(count_col))), variance)


def _count_baseline(
    count_col: str, prior_mean: float, prior_var: float
) -> tuple[Column, Column]:
    """Return the baseline count and the day's z-score under a log-normal model."""
    residual = F.log1p(count_col) - prior_mean
    n_days = F.count("*").over(_previous_days_window())
    total = _sum_over_previous_days(residual)
    sum_sq = _sum_over_previous_days(residual * residual)
    weight = n_days + _MEAN_PRIOR_DAYS
    squared_deviations = (
        _VARIANCE_PRIOR_DAYS * prior_var + sum_sq - total * total / weight
    )
    stddev = F.sqrt(
        squared_deviations / (n_days + _VARIANCE_PRIOR_DAYS) * (1 + 1 / weight)
    )
    return F.expm1(prior_mean + total / weight), (residual - total / weight) / stddev


def _masking_baseline(prior_rate: float) -> tuple[Column, Column]:
    """Return the baseline share of masked messages and the day's z-score."""
    sample_size = _sum_over_previous_days("n_messages") + _RATE_PRIOR_MESSAGES
    baseline = (
        _sum_over_previous_days("n_masked") + _RATE_PRIOR_MESSAGES * prior_rate
    ) / sample_size
    n_messages = F.col("n_messages")
    # The arcsine transform stabilises the variance of any proportion at 1 / count (Anscombe, 1948).
    daily_rate = (F.col("n_masked") + 3 / 8) / (n_messages + 3 / 4)
    delta = 2 * (F.asin(F.sqrt(daily_rate)) - F.asin(F.sqrt(baseline)))
    return baseline, delta / F.sqrt(1 / (n_messages + 1 / 2) + 1 / sample_size)
