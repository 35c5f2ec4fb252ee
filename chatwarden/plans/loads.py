"""Split historical data into successive incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.functions.times import timestamp_literal

SECOND_LOAD_FROM = "2026-03-16"


def split_loads(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` by `record_ts` into rows before the ISO-8601 `cutoff` and rows at or after it."""
    is_before_cutoff = F.col("record_ts") < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
