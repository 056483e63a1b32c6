"""Deduplication and reconciliation of facts migrated from a system that enforced no constraints."""

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import (
    sum_amount_structs,
    amount_to_double,
    exact_sum,
    finite,
    amount_or_zero,
)
from tillhouse.functions.identity import fact_digest
from tillhouse.functions.times import month_start, year_month
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordered import first_per_key
from tillhouse.sources.scratch import materialize


def deduplicate(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the facts deduplicated by `row_hash`, and a summary of each duplicated hash.

    Keeps the row with the lowest `sales_key`. Rows with a null hash cannot be matched and are all
    kept. Duplicate hashes are found first to avoid sorting the unique rows, which are the majority.
    """
    hashed_facts = facts.filter("row_hash IS NOT NULL")
    duplicate_hashes = materialize(
        hashed_facts.groupBy("row_hash").count().filter("count > 1").drop("count")
    )
    duplicate_rows = skew_safe_join(
        hashed_facts, duplicate_hashes, "row_hash", "left_semi"
    )
    retained_rows = first_per_key(
        duplicate_rows, ["row_hash"], ["sales_key NULLS LAST", "xxhash64(*)"]
    )
    deduplicated = skew_safe_join(
        facts, duplicate_hashes, "row_hash", "left_anti"
    ).unionByName(retained_rows)

    column_exprs = {
        name: finite(name) if dtype == "double" else name
        for name, dtype in facts.dtypes
    }
    duplicate_summary = (
        duplicate_rows.select(*alias_exprs(**column_exprs))
        .groupBy(*column_exprs)
        .agg(*alias_exprs(alike="count(*)", revenue=exact_sum("total")))
        .groupBy("row_hash")
        .agg(
            *alias_exprs(
                copies="sum(alike)",
                distinct_rows="count(*)",
                kept_sales_key="min(sales_key)",
                revenue_before=amount_to_double(sum_amount_structs("revenue")),
            )
        )
    )
    return deduplicated.selectExpr(*facts.columns), duplicate_summary


def reconcile(source: DataFrame, migrated: DataFrame) -> DataFrame:
    """Compare two fact tables by `sales_key` and summarize the results by sale month.

    Each source fact is classified as `same`, `changed`, `repeated` or `missing`; rows found only in
    the migrated table are `extra`. Rows are reduced to 64-bit digests and duplicate keys are
    aggregated first, which keeps the shuffle small and the join one-to-one.
    """
    source_digests = source.select(
        "sales_key",
        "total",
        *alias_exprs(month=month_start("txn_date"), source_digest=fact_digest()),
    )
    migrated_digests = migrated.groupBy("sales_key").agg(
        *alias_exprs(
            copies="count(*)",
            revenue=exact_sum("total"),
            digest=f"min({fact_digest()})",
        )
    )
    status_expr = """CASE
        WHEN source_digest IS NULL THEN 'extra'
        WHEN copies IS NULL THEN 'missing'
        WHEN copies > 1 THEN 'repeated'
        WHEN digest = source_digest THEN 'same'
        ELSE 'changed' END"""
    return (
        source_digests.join(migrated_digests, "sales_key", "full")
        .groupBy("month", *alias_exprs(status=status_expr))
        .agg(
            *alias_exprs(
                source_rows="count(source_digest)",
                migrated_rows="coalesce(sum(copies), 0)",
                source_revenue=amount_to_double(amount_or_zero(exact_sum("total"))),
                migrated_revenue=amount_to_double(
                    amount_or_zero(sum_amount_structs("revenue"))
                ),
            )
        )
        .selectExpr(
            f"coalesce({year_month('month')}, 'none') AS year_month", "* EXCEPT (month)"
        )
    )
