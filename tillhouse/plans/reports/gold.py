"""Gold tables: precomputed aggregates that dashboards query instead of the fact table."""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs, to_sql_literals
from tillhouse.functions.amounts import (
    sum_amount_structs,
    amount_count,
    amount_to_double,
    exact_sum,
    build_sum_exprs,
)
from tillhouse.functions.identity import fact_digest
from tillhouse.functions.times import year_month
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.star import roll_up, with_branch_code, with_month
from tillhouse.plans.loading.loader import FACT_REVISION
from tillhouse.schema import FACTS
from tillhouse.sources.months import get_sale_months, filter_by_months
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import (
    Release,
    StoredTable,
    Warehouse,
    get_partition_value,
)

MONTHLY_REVENUE = "gold_monthly_revenue"
REVENUE_CUBE = "gold_revenue_cube"

# Release metadata keys for the monthly table: its load watermark in epoch microseconds, and the
# revision and folders of the fact table it was built from.
SUMMARY_WATERMARK = "monthly_revenue_through"
SUMMARIZED_REVISION = "monthly_revenue_revision"
SUMMARIZED_FOLDERS = "monthly_revenue_folders"

_MONTHLY_KEY = ["year_month", "branch_code", "product_line_name"]
_MONTHLY_AGGREGATES = {
    "transaction_count": "count(*)",
    "revenue_sum": exact_sum("total"),
    "rating_sum": exact_sum("rating"),
    "rating_count": amount_count("rating"),
    "checksum": f"sum(CAST({fact_digest()} AS decimal(38, 0)))",
}
# Display value for dashboards, stored alongside the exact sum used by incremental refreshes.
_REVENUE_AS_DOUBLE = f"{amount_to_double('revenue_sum')} AS revenue"

# A grain code has a letter for each grouped dimension and a dash for each rolled-up dimension.
_CUBE_DIMENSIONS = {"m": "month", "b": "branch_code", "p": "product_line_name"}
_ALL_GRAINS = f"array({to_sql_literals(*map(''.join, product('m-', 'b-', 'p-')))})"


def refresh_monthly_revenue(
    warehouse: Warehouse,
    facts: DataFrame,
    branches: DataFrame,
    product_lines: DataFrame,
) -> Release:
    """Incrementally merge new loads into the monthly revenue table, creating it if needed.

    Only facts past the watermark are aggregated, and only the affected months are rewritten,
    regardless of age. The watermark is committed with the data, so no load is counted twice. After
    a rollback, correction or late delivery, the affected months are recomputed, and rows whose
    facts changed have `revised_in` set to the new release number.
    """
    release = warehouse.latest()
    dimensions = {"branch_key": branches, "product_line_key": product_lines}
    revision = release.notes.get(FACT_REVISION)
    watermark = release.notes.get(SUMMARY_WATERMARK)
    is_append_only = (
        watermark is not None and release.notes.get(SUMMARIZED_REVISION) == revision
    )
    if is_append_only:
        facts = facts.filter(f"loaded_at > timestamp_micros({watermark})")
    new_watermark = facts.selectExpr("unix_micros(max(loaded_at))").first()[0]
    if is_append_only and new_watermark is None:
        return release

    def aggregate_monthly(df: DataFrame) -> DataFrame:
        aggregated = roll_up(
            with_month(df),
            dimensions,
            list(_CUBE_DIMENSIONS.values()),
            **_MONTHLY_AGGREGATES,
        )
        return aggregated.selectExpr(
            f"{year_month('month')} AS year_month",
            "* EXCEPT (month)",
            f"timestamp_micros({new_watermark or 0}) AS refreshed_at",
            "0L AS revised_in",
        )

    if MONTHLY_REVENUE not in release.tables:
        release = release.replacing(_write_months(warehouse, aggregate_monthly(facts)))
    elif is_append_only:
        release = _upsert_months(release, aggregate_monthly(facts))
    else:
        months = _find_changed_months(release, facts, dimensions)
        release = _overwrite_months(
            release, aggregate_monthly(filter_by_months(facts, months)), months
        )
    folders = (
        release.tables[FACTS.name].folders if FACTS.name in release.tables else None
    )
    return release.publish(
        **{
            SUMMARY_WATERMARK: new_watermark,
            SUMMARIZED_REVISION: revision,
            SUMMARIZED_FOLDERS: folders,
        }
    )


def _find_changed_months(
    release: Release, facts: DataFrame, dimensions: dict[str, DataFrame]
) -> set[str]:
    """Return the months with added or removed fact folders, or facts missing a dimension row."""
    previous_folders = release.notes.get(SUMMARIZED_FOLDERS)
    fact_table = release.tables.get(FACTS.name)
    removed_months = (
        {None}
        if previous_folders is None
        else _get_partition_months(set(previous_folders) - set(fact_table.folders))
    )
    if None in removed_months:
        return _get_partition_months(release.tables[MONTHLY_REVENUE].folders) | set(
            get_sale_months(facts)
        )
    added_facts = release.warehouse.read(
        fact_table.without(replace(fact_table, folders=previous_folders))
    )
    orphaned_facts = [
        skew_safe_join(facts, dimension, key, "left_anti")
        for key, dimension in dimensions.items()
    ]
    return removed_months | set(
        get_sale_months(reduce(DataFrame.unionByName, orphaned_facts, added_facts))
    )


def _get_partition_months(folders: Iterable[str]) -> set[str | None]:
    return {get_partition_value(folder, "month") for folder in folders}


def _overwrite_months(
    release: Release, monthly_totals: DataFrame, months: set[str]
) -> Release:
    """Return the release with the given months overwritten, dropping rows with no facts left."""
    warehouse = release.warehouse
    affected_partitions = release.tables[MONTHLY_REVENUE].touching(months)
    existing_metadata = warehouse.read(affected_partitions).selectExpr(
        *_MONTHLY_KEY, "checksum", "struct(refreshed_at, revised_in) AS unchanged"
    )
    revised = monthly_totals.join(
        existing_metadata, [*_MONTHLY_KEY, "checksum"], "left"
    ).selectExpr(
        *_MONTHLY_KEY,
        *_MONTHLY_AGGREGATES,
        "coalesce(unchanged.refreshed_at, refreshed_at) AS refreshed_at",
        f"coalesce(unchanged.revised_in, {release.number + 1}) AS revised_in",
    )
    return release.swapping(affected_partitions, _write_months(warehouse, revised))


def _upsert_months(release: Release, increments: DataFrame) -> Release:
    warehouse = release.warehouse
    with Scratch(warehouse.spark) as scratch:
        increments = scratch.materialize(increments)
        months = [
            row.year_month
            for row in increments.select("year_month").distinct().collect()
        ]
        affected_partitions = release.tables[MONTHLY_REVENUE].touching(months)
        sum_exprs = build_sum_exprs(increments.dtypes, _MONTHLY_AGGREGATES)
        merged = (
            warehouse.read(affected_partitions)
            .select(increments.columns)
            .union(increments)
            .groupBy(*_MONTHLY_KEY)
            .agg(
                *alias_exprs(
                    **sum_exprs,
                    refreshed_at="max(refreshed_at)",
                    revised_in="max(revised_in)",
                )
            )
        )
        return release.swapping(affected_partitions, _write_months(warehouse, merged))


def _write_months(warehouse: Warehouse, monthly_totals: DataFrame) -> StoredTable:
    return warehouse.write(
        MONTHLY_REVENUE,
        monthly_totals.selectExpr("*", _REVENUE_AS_DOUBLE),
        "year_month",
    )


def publish_revenue_cube(
    warehouse: Warehouse,
    facts: DataFrame,
    branches: DataFrame,
    product_lines: DataFrame,
) -> Release:
    """Rebuild and publish the revenue cube with all subtotals by month, branch and product line."""
    facts = with_month(facts)
    measures = {
        "transaction_count": "count(*)",
        "revenue": exact_sum("total"),
        "gross_income": exact_sum("gross_income"),
    }
    dimensions = {"branch_key": branches, "product_line_key": product_lines}
    base_aggregates = roll_up(
        facts, dimensions, list(_CUBE_DIMENSIONS.values()), **measures
    )
    with Scratch(warehouse.spark) as scratch:
        invoice_counts = _count_distinct_invoices(
            facts, branches, product_lines, scratch
        )
        cube = (
            _explode_grains(base_aggregates, _ALL_GRAINS, *measures)
            .unionByName(invoice_counts, allowMissingColumns=True)
            .groupBy(
                "grain",
                *alias_exprs(
                    year_month=f"coalesce({year_month('month')}, 'ALL')",
                    branch_code="coalesce(branch_code, 'ALL')",
                    product_line_name="coalesce(product_line_name, 'ALL')",
                ),
            )
            .agg(
                *alias_exprs(
                    transaction_count="sum(transaction_count)",
                    invoice_count="coalesce(sum(invoices), 0)",
                    revenue=amount_to_double(sum_amount_structs("revenue")),
                    gross_income=amount_to_double(sum_amount_structs("gross_income")),
                )
            )
        )
        return (
            warehouse.latest().replacing(warehouse.write(REVENUE_CUBE, cube)).publish()
        )


def _count_distinct_invoices(
    facts: DataFrame, branches: DataFrame, product_lines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return partial `invoices` counts that sum to the exact distinct count for each cube cell.

    A naive cube would shuffle every invoice line eight times. Nearly all invoices belong to one
    month and branch, so their counts are additive over those dimensions and are computed only at
    the two finest grains. Only invoices spanning months or branches are counted at all eight.
    """
    invoiced_facts = facts.filter("invoice_id IS NOT NULL")
    non_additive_invoices = scratch.materialize(
        invoiced_facts.groupBy("invoice_id")
        .agg(
            *alias_exprs(
                scattered="min(month) < max(month) OR min(branch_key) < max(branch_key)"
            )
        )
        .filter("scattered")
    )
    invoice_lines = skew_safe_join(
        with_branch_code(invoiced_facts, branches), product_lines, "product_line_key"
    )
    invoice_lines = skew_safe_join(
        invoice_lines, non_additive_invoices, "invoice_id", "left"
    )
    count_grains = f"IF(scattered, {_ALL_GRAINS}, array('mbp', 'mb-'))"
    partial_counts = (
        _explode_grains(invoice_lines, count_grains, "scattered", "invoice_id")
        .groupBy(
            *alias_exprs(own_grain="grain"), *_CUBE_DIMENSIONS.values(), "scattered"
        )
        .agg(*alias_exprs(invoices="count(DISTINCT invoice_id)"))
    )
    rollup_grains = f"""IF(scattered, array(own_grain),
        filter({_ALL_GRAINS}, grain -> right(grain, 1) = right(own_grain, 1)))"""
    return _explode_grains(partial_counts, rollup_grains, "invoices")


def _explode_grains(
    df: DataFrame, grains_expr: str, *passthrough_columns: str
) -> DataFrame:
    """Explode each row into one row per grain, setting rolled-up dimensions to null."""
    dimension_exprs = [
        f"IF(contains(grain, '{code}'), {column}, NULL) AS {column}"
        for code, column in _CUBE_DIMENSIONS.items()
    ]
    return df.selectExpr("*", f"explode({grains_expr}) AS grain").selectExpr(
        "grain", *dimension_exprs, *passthrough_columns
    )
