"""Reporting jobs that run against the warehouse tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.amounts import amount_to_double, ratio
from tillhouse.operators.batches import prepare_feed_batches
from tillhouse.operators.star import denormalize_sales
from tillhouse.plans.loading import maintenance
from tillhouse.plans.reports import analyst_sql, gold, pack, standard
from tillhouse.schema import (
    BRANCHES,
    FACTS,
    FEED,
    PRODUCT_LINES,
    SILVER_TABLES,
    WAREHOUSE_TABLES,
)
from tillhouse.session import build_non_ansi_session
from tillhouse.sources.sql_files import run_sql_file
from tillhouse.sources.tables import (
    find_tables,
    read_table,
    read_tables,
    require_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from tillhouse.sources.warehouse import Release, Warehouse

_MONTHLY_OUTPUT_COLUMNS = (
    "year_month",
    "branch_code",
    "product_line_name",
    "transaction_count",
    "revenue",
    f"{ratio(amount_to_double('rating_sum'), 'rating_count')} AS avg_rating",
)


def rating_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and transaction count per product line, highest rated first."""
    return standard.rating_by_product_line(
        *read_tables(spark, data_dir, FACTS, PRODUCT_LINES)
    )


def customer_type_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend and average transaction value by customer type."""
    return standard.customer_type_spend(read_table(spark, data_dir, FACTS))


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales dashboard KPIs."""
    return standard.kpi_dashboard(read_table(spark, data_dir, FACTS))


def sales_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and distinct invoices per branch and city, most transactions first."""
    return standard.sales_per_branch(*read_tables(spark, data_dir, FACTS, BRANCHES))


def sales_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by payment method, highest first."""
    return standard.sales_by_payment(read_table(spark, data_dir, FACTS))


def running_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative revenue for the current version of each branch."""
    return standard.running_revenue_daily(
        *read_tables(spark, data_dir, FACTS, BRANCHES)
    )


def monthly_branch_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by branch, city and product line, with ranks and a running total."""
    tables = read_tables(spark, data_dir, FACTS, BRANCHES, PRODUCT_LINES)
    return standard.monthly_branch_product(*tables)


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's monthly revenue with its previous month that had sales."""
    return standard.month_over_month(*read_tables(spark, data_dir, FACTS, BRANCHES))


def top_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's top three product lines by revenue, with their revenue share."""
    return standard.top_product_lines(
        *read_tables(spark, data_dir, FACTS, BRANCHES, PRODUCT_LINES)
    )


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales denormalized with product line, branch and city names for BI tools."""
    return denormalize_sales(
        *read_tables(spark, data_dir, FACTS, BRANCHES, PRODUCT_LINES)
    )


def sql_file_report(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Run a SQL file against the four warehouse tables. Defaults to the product line overview."""
    tables = find_tables(spark, data_dir, *WAREHOUSE_TABLES)
    if path is None:
        return analyst_sql.run(spark, "product_line_overview", tables)
    return run_sql_file(spark, path, tables)


def sql_folder_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly margins from a SQL folder with ANSI mode off, so division by zero is null."""
    non_ansi_spark = build_non_ansi_session(spark)
    tables = find_tables(non_ansi_spark, data_dir, *WAREHOUSE_TABLES)
    release = analyst_sql.build(
        create_scratch_warehouse(non_ansi_spark), "margins", tables
    )
    return Warehouse(spark, release.warehouse.root.uri).latest().read("monthly_margins")


def report_pack_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nine standard reports as tables and as CSV, and return their control totals."""
    tables = require_tables(spark, data_dir, *SILVER_TABLES)
    return pack.compute_control_totals(
        pack.publish_report_pack(create_scratch_warehouse(spark), tables)
    )


def gold_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's revenue cube over month, branch and product line."""
    tables = read_tables(spark, data_dir, FACTS, BRANCHES, PRODUCT_LINES)
    return gold.publish_revenue_cube(create_scratch_warehouse(spark), *tables).read(
        gold.REVENUE_CUBE
    )


def gold_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue table without the latest load, then merge that load into it.

    The refresh is repeated to simulate a scheduler retry, which is a no-op.
    """
    warehouse = create_scratch_warehouse(spark)
    facts, *dimensions = read_tables(spark, data_dir, FACTS, BRANCHES, PRODUCT_LINES)
    latest_load_micros = facts.selectExpr("unix_micros(max(loaded_at))").first()[0]
    latest_load_ts = f"timestamp_micros({latest_load_micros or 0})"
    gold.refresh_monthly_revenue(
        warehouse, facts.filter(f"loaded_at < {latest_load_ts}"), *dimensions
    )
    gold.refresh_monthly_revenue(warehouse, facts, *dimensions)
    release = gold.refresh_monthly_revenue(warehouse, facts, *dimensions)
    summary = release.read(gold.MONTHLY_REVENUE)
    return summary.selectExpr(
        *_MONTHLY_OUTPUT_COLUMNS, f"refreshed_at = {latest_load_ts} AS refreshed"
    )


def gold_refresh_after_rollback(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2023, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Refresh the monthly revenue table after merging feed corrections and after a rollback."""
    warehouse = create_working_copy(spark, data_dir, *SILVER_TABLES, by_month=True)

    def refresh() -> Release:
        tables = read_tables(spark, warehouse.root.uri, FACTS, BRANCHES, PRODUCT_LINES)
        return gold.refresh_monthly_revenue(warehouse, *tables)

    def refresh_and_summarize(stage: str, change_release: Release) -> DataFrame:
        summary = refresh().read(gold.MONTHLY_REVENUE)
        revised_expr = f"revised_in > {change_release.number}"
        return summary.selectExpr(
            f"'{stage}' AS moment",
            *_MONTHLY_OUTPUT_COLUMNS,
            f"{revised_expr} AS refreshed",
        )

    refresh()
    records = prepare_feed_batches(read_table(spark, data_dir, FEED))
    corrected = refresh_and_summarize(
        "corrected", maintenance.merge_corrections(warehouse, records)
    )
    rollback_release = maintenance.roll_back(warehouse, cutoff)
    # The next refresh repeats this one to simulate a scheduler retry, and is a no-op.
    refresh()
    return corrected.union(refresh_and_summarize("rolled_back", rollback_release))
