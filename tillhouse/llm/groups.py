"""Add group-level aggregates to each row, using salting to handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

SALT_BUCKETS = 256

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], salt_by: str, **totals: AggregateSpec
) -> DataFrame:
    """Add one column per keyword argument: the `min`, `max` or `sum` over the row's group.

    A plain window would send an entire group to one task. Instead, each group is salted into
    `SALT_BUCKETS` buckets by a hash of `salt_by`, and the window runs over one partial aggregate
    per bucket. Keys must not be null. `rows` is scanned twice.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
    partial_aggs = salted.groupBy(*key, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    group_window = Window.partitionBy(*key)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(group_aggs, [*key, "_salt"]).drop("_salt")
