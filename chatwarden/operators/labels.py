"""Message labels derived from moderator reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_messages(messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed message, with a `label` of 1 (abusive) or 0 (harmless).

    The label comes from the latest review with a verdict, breaking ties by highest `review_no`.
    """
    labels = (
        reviews.filter(F.col("abusive").isin(0, 1))
        .groupBy("message_no")
        .agg(F.max_by("abusive", F.struct("reviewed_at", "review_no")).alias("label"))
    )
    return messages.join(labels, "message_no")
