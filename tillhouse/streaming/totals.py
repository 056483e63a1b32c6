"""Micro-batch processors that maintain sales aggregates, counting only each sale's first record.

Exact sums are stored alongside the rounded values, so each micro-batch updates them incrementally
without re-aggregating earlier sales. The daily table grows over time and is partitioned by month.
The others have at most one row per branch and product line, so upserts rewrite them in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import all_not_null, alias_exprs
from tillhouse.functions.amounts import (
    sum_amount_structs,
    exact_sum,
    to_rounded_double,
    build_sum_exprs,
)
from tillhouse.operators.cleaning import clean_records
from tillhouse.operators.joins import skew_safe_join
from tillhouse.plans.reports import standard
from tillhouse.sources.months import SALE_MONTH, get_sale_months
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release
from tillhouse.streaming.history import (
    HISTORICAL_HASHES,
    write_first_seen_records,
    with_historical_hashes,
)

DAILY_REVENUE = "live_daily_revenue"
DASHBOARD = "live_dashboard"
LINE_REVENUE = "live_line_revenue"
LEADERBOARD = "live_leaderboard"


def update_daily_revenue(
    feed: DataFrame, release: Release, scratch: Scratch
) -> Release:
    """Add new sales to daily revenue and update each branch's running totals from those dates on.

    Only the affected days are recomputed, and only their month partitions are rewritten.
    """
    release, sales = _extract_new_sales(feed, release, DAILY_REVENUE, scratch)
    warehouse = release.warehouse
    keys = ["branch", "txn_date"]
    deltas = sales.groupBy(*keys).agg(
        *alias_exprs(transaction_count="count(*)", revenue=exact_sum("total"))
    )
    if DAILY_REVENUE not in release.tables:
        daily = standard.with_running_revenue(deltas, "branch")
        return release.replacing(warehouse.write(DAILY_REVENUE, daily, SALE_MONTH))

    deltas = scratch.materialize(deltas)
    cutoffs = scratch.materialize(
        deltas.groupBy("branch").agg(*alias_exprs(changed_from="min(txn_date)"))
    )
    existing = skew_safe_join(release.read(DAILY_REVENUE), cutoffs, "branch")
    affected_rows = (
        existing.filter("txn_date >= changed_from").select(deltas.columns).union(deltas)
    )
    affected_partitions = release.tables[DAILY_REVENUE].touching(
        get_sale_months(affected_rows)
    )
    # Seed each branch's running total with one null-dated row that sums its earlier days.
    opening_balance = existing.filter("txn_date < changed_from").groupBy("branch")
    opening_balance = opening_balance.agg(
        *alias_exprs(revenue=sum_amount_structs("revenue"))
    )
    daily = affected_rows.groupBy(*keys).agg(
        *alias_exprs(**build_sum_exprs(deltas.dtypes, deltas.columns[len(keys) :]))
    )
    daily = daily.unionByName(opening_balance, allowMissingColumns=True)
    updated = standard.with_running_revenue(daily, "branch").filter(
        "txn_date IS NOT NULL"
    )

    unchanged = skew_safe_join(
        warehouse.read(affected_partitions), cutoffs, "branch", "left"
    )
    unchanged = unchanged.filter("coalesce(txn_date < changed_from, true)").drop(
        "changed_from"
    )
    staged = warehouse.write(DAILY_REVENUE, updated.unionByName(unchanged), SALE_MONTH)
    return release.swapping(affected_partitions, staged)


def update_dashboard(
    feed: DataFrame, release: Release, scratch: Scratch, *, earlier: DataFrame
) -> Release:
    """Add new sales to the dashboard KPIs, which are initialized from the existing facts."""
    release = with_historical_hashes(release, earlier)
    release, sales = _extract_new_sales(
        feed, release, DASHBOARD, scratch, HISTORICAL_HASHES
    )
    measures = ["total", "quantity", "rating"]
    if DASHBOARD not in release.tables:
        sales = sales.select(*measures).union(earlier.select(*measures))
    deltas = sales.agg(*alias_exprs(**standard.KPI_AGGREGATES))
    kpis = standard.with_kpi_metrics(upsert_totals(release, DASHBOARD, deltas, []))
    return release.replacing(release.warehouse.write(DASHBOARD, kpis))


def update_leaderboard(
    feed: DataFrame, release: Release, scratch: Scratch, places: int = 3
) -> Release:
    """Re-rank product lines per branch. Totals are stored for all, as any may later rank higher."""
    release, sales = _extract_new_sales(feed, release, LINE_REVENUE, scratch)
    warehouse = release.warehouse
    keys = ["branch", "product_line"]
    deltas = sales.groupBy(*keys).agg(*alias_exprs(revenue=exact_sum("total")))
    totals = warehouse.write(
        LINE_REVENUE, upsert_totals(release, LINE_REVENUE, deltas, keys)
    )
    ranked = standard.get_top_product_lines(
        warehouse.read(totals), "branch", places
    ).selectExpr(*keys, f"{to_rounded_double('revenue')} AS revenue", "rev_rank")
    return release.replacing(totals, warehouse.write(LEADERBOARD, ranked))


def upsert_totals(
    release: Release, table: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored totals with `deltas` added to matching keys and inserted for new keys."""
    if table not in release.tables:
        return deltas
    sum_exprs = build_sum_exprs(
        deltas.dtypes, [column for column in deltas.columns if column not in keys]
    )
    existing = release.read(table).selectExpr(*deltas.columns)
    return existing.union(deltas).groupBy(*keys).agg(*alias_exprs(**sum_exprs))


def _extract_new_sales(
    feed: DataFrame,
    release: Release,
    table: str,
    scratch: Scratch,
    index: str | None = None,
) -> tuple[Release, DataFrame]:
    """Deduplicate a micro-batch and return the release with updated history and valid new sales."""
    required_cols = ["txn_date", "branch", "product_line"]
    records = clean_records(feed).selectExpr(
        "row_hash",
        "delivered_at",
        "record_id",
        *required_cols,
        "total",
        "quantity",
        "rating",
    )
    first_seen = write_first_seen_records(
        records, release, f"{table}_sales", scratch, index=index
    )
    return release.appending(first_seen), release.warehouse.read(first_seen).filter(
        all_not_null(*required_cols)
    )
