"""Star schema helpers for aggregating facts by dimension attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import build_sum_exprs
from tillhouse.functions.times import month_start
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schema import FACTS


def roll_up(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Sequence[str],
    **measures: str,
) -> DataFrame:
    """Aggregate additive `measures` by the fact and dimension columns listed in `by`.

    `dimensions` maps each surrogate key to its table; unmatched facts are dropped. Facts are
    pre-aggregated by those keys before any join. This avoids hashing strings per fact and reduces
    a high-volume branch to a few rows, whether or not its dimension is small enough to broadcast.
    The result is partitioned by the first `by` column, so windows over that column need no
    additional shuffle.
    """
    fact_cols = [
        column for column in by if column in facts.columns and column not in dimensions
    ]
    sums = facts.groupBy(*dimensions, *fact_cols).agg(*alias_exprs(**measures))
    for key, dimension in dimensions.items():
        sums = skew_safe_join(sums, dimension, key)
    return (
        sums.repartition(by[0])
        .groupBy(*by)
        .agg(*alias_exprs(**build_sum_exprs(sums.dtypes, measures)))
    )


def with_month(facts: DataFrame) -> DataFrame:
    """Add `month`, the first day of the month of sale."""
    return facts.selectExpr("*", f"{month_start('txn_date')} AS month")


def with_branch_code(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Add `branch_code` from each fact's branch version, current or not. Drop unmatched facts."""
    return skew_safe_join(
        facts, branches.selectExpr("branch_key", "branch_code"), "branch_key"
    )


def denormalize_sales(
    facts: DataFrame, branches: DataFrame, product_lines: DataFrame
) -> DataFrame:
    """Return every fact with its dimension attributes, which are null for unmatched keys."""
    measures = FACTS.columns[FACTS.columns.index("txn_date") :]
    attributes = ["product_line_name", "branch_code", "city"]
    with_product_line = skew_safe_join(facts, product_lines, "product_line_key", "left")
    denormalized = skew_safe_join(with_product_line, branches, "branch_key", "left")
    return denormalized.selectExpr(
        "row_hash", "sales_key", "invoice_id", *attributes, *measures
    )
