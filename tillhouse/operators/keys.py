"""Generate gapless surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.ordered import with_running_totals

# New rows are numbered in this many independent hash buckets per batch.
NUM_BUCKETS = 16_384

# Inputs known to have at most this many rows are numbered in one task, which saves four stages.
ONE_TASK_ROWS = 200_000


def assign_keys(
    rows: DataFrame,
    key: str,
    *,
    after: DataFrame,
    batch: str,
    identity: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add a surrogate `key` in batch order, continuing from its maximum value in `after`.

    `identity` must be unique within a batch. Keys are deterministic given the identities, so task
    retries and reruns assign the same keys. Only the bucket counts go through a single task, unless
    `at_most`, an upper bound on the row count, shows that all rows fit in one.
    """
    bucketed = rows.selectExpr(
        "*", f"pmod(xxhash64({identity}), {NUM_BUCKETS}) AS _slice"
    )
    if at_most is not None and at_most <= ONE_TASK_ROWS:
        numbered = with_running_totals(
            bucketed, [[]], [batch, "_slice", identity], {key: "1"}
        )
    else:
        numbered = with_running_totals(
            bucketed, [[], [batch, "_slice"]], [identity], {key: "1"}
        )
    max_key = after.selectExpr(f"coalesce(max({key}), 0)").scalar()
    return numbered.withColumn(key, expr(key) + max_key).drop("_slice")
