"""Join a large DataFrame to a lookup table that is usually, but not always, small."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

# Compared with the planner's estimate, which for a Parquet table is its size on disk.
MAX_BROADCAST_BYTES = 10 * 1024 * 1024


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` on a join key that may be heavily skewed in `rows`.

    A lookup table within the size threshold is broadcast, so `rows` is not shuffled. A larger one
    uses a shuffle join, where adaptive query execution (AQE) splits skewed partitions. Spark does
    that only if both sides are shuffled for the join itself, hence the rebalance hint.
    """
    if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), on, how)
    return rows.join(lookup.hint("rebalance"), on, how)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate (very large if unknown) without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
