"""Deterministic sampling of sales, stratified by branch."""

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.star import with_branch_code
from tillhouse.sources.scratch import materialize

ROWS_PER_RANGE = 1_000_000


def sample_by_branch(
    facts: DataFrame, branches: DataFrame, downsample_factor: int = 100
) -> DataFrame:
    """Sample one in `downsample_factor` facts per branch, rounded up, and add a sampling `weight`.

    The facts with the lowest hashes are selected, so a later sample retains most of an earlier one.
    To avoid sorting a whole branch, its facts are counted per hash range. Only the ranges that
    overlap the sample are then ranked, each independently.
    """
    prefix_length, fact_count = 2, facts.count()
    while fact_count > ROWS_PER_RANGE * 16**prefix_length:
        prefix_length += 1
    sales = with_branch_code(facts, branches).selectExpr(
        "*", f"left(row_hash, {prefix_length}) AS hash_range"
    )
    sampled_ranges = materialize(
        sales.groupBy("branch_code", "hash_range")
        .count()
        .select(
            "branch_code",
            "hash_range",
            *alias_exprs(
                below="sum(count) OVER (PARTITION BY branch_code ORDER BY hash_range) - count",
                population="sum(count) OVER (PARTITION BY branch_code)",
            ),
        )
        .selectExpr(
            "*",
            f"(population + {downsample_factor - 1}) div {downsample_factor} AS sample_size",
        )
        .filter("below < sample_size")
    )
    rank_expr = "below + row_number() OVER (PARTITION BY branch_code, hash_range ORDER BY row_hash)"
    return (
        skew_safe_join(sales, sampled_ranges, ["branch_code", "hash_range"])
        .selectExpr("*", f"{rank_expr} AS rank", "population / sample_size AS weight")
        .filter("rank <= sample_size")
        .selectExpr(
            "sales_key", "row_hash", "branch_code", "txn_date", "total", "weight"
        )
    )
