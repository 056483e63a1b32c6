"""Streaming jobs. Each replays a data directory's deliveries, restarts once from its checkpoint
midway, and returns results from the final state of its tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import amount_to_double, exact_sum
from tillhouse.plans.reports.standard import KPI_METRICS
from tillhouse.schema import BRANCHES, FACTS, FEED, LANDING_ARCHIVE, SILVER_TABLES
from tillhouse.sources.tables import (
    read_table,
    read_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from tillhouse.sources.warehouse import Release
from tillhouse.streaming import loads, monitors, totals
from tillhouse.streaming.raw_history import RAW_HISTORY
from tillhouse.streaming.replay import replay_feed, replay_landing
from tillhouse.streaming.runner import BatchProcessor

_REVENUE = amount_to_double(exact_sum("total"))


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing CSV file into the raw history once and return per-file metrics."""
    archive = read_table(spark, data_dir, LANDING_ARCHIVE)
    return (
        replay_landing(archive, create_scratch_warehouse(spark))
        .read(RAW_HISTORY.name)
        .groupBy("file_path")
        .agg(
            *alias_exprs(
                record_count="count(*)",
                undated_count="count_if(txn_date IS NULL)",
                min_hash="min(row_hash)",
                revenue=_REVENUE,
            )
        )
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse load per delivery and aggregate the new facts by load time and branch."""
    warehouse = create_working_copy(spark, data_dir, *SILVER_TABLES)
    max_sales_key = (
        warehouse.latest().read(FACTS.name).selectExpr("max(sales_key)").first()[0]
    )
    feed = read_table(spark, data_dir, FEED)
    release = replay_feed(feed, warehouse, loads.load_deliveries, whole_deliveries=True)
    metrics = {
        "fact_count": "count(*)",
        "product_lines": "count(DISTINCT product_line_key)",
        "revenue": _REVENUE,
    }
    return (
        release.read(FACTS.name)
        .filter("true" if max_sales_key is None else f"sales_key > {max_sales_key}")
        .groupBy("loaded_at", "branch_key")
        .agg(*alias_exprs(**metrics))
        .join(release.read(BRANCHES.name), "branch_key")
        .selectExpr("loaded_at", "branch_code", "city", "valid_from", *metrics)
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming records as facts, dropping duplicates however late they arrive."""
    product_lines, branches, facts = read_tables(spark, data_dir, *SILVER_TABLES)
    dimensions = {"product_lines": product_lines, "branches": branches}
    processor = partial(loads.append_streamed_facts, earlier=facts, **dimensions)
    return _replay_stored_feed(spark, data_dir, processor).read(loads.STREAMED_FACTS)


def stream_branch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change event for each new branch or city change as records arrive."""
    processor = partial(
        monitors.announce_branch_changes, branches=read_table(spark, data_dir, BRANCHES)
    )
    return _replay_stored_feed(spark, data_dir, processor).read(monitors.BRANCH_CHANGES)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per delivery while its records are still arriving."""
    return _replay_stored_feed(spark, data_dir, monitors.count_quality_problems).read(
        monitors.DELIVERY_QUALITY
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily and cumulative revenue per branch, including late-arriving sales."""
    release = _replay_stored_feed(spark, data_dir, totals.update_daily_revenue)
    return release.read(totals.DAILY_REVENUE).drop("revenue")


def stream_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five dashboard KPIs, initialized from the existing facts."""
    processor = partial(
        totals.update_dashboard, earlier=read_table(spark, data_dir, FACTS)
    )
    return (
        _replay_stored_feed(spark, data_dir, processor)
        .read(totals.DASHBOARD)
        .selectExpr(*KPI_METRICS)
    )


def stream_top_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of each branch's top three product lines by revenue."""
    return _replay_stored_feed(spark, data_dir, totals.update_leaderboard).read(
        totals.LEADERBOARD
    )


def _replay_stored_feed(
    spark: SparkSession, data_dir: str, processor: BatchProcessor
) -> Release:
    return replay_feed(
        read_table(spark, data_dir, FEED), create_scratch_warehouse(spark), processor
    )
