"""Load jobs that run on copies of a data directory's tables and return the stored results."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import amount_to_double, exact_sum
from tillhouse.functions.times import instant, month_start, year_month
from tillhouse.operators import dimensions
from tillhouse.operators.batches import prepare_feed_batches, prepare_bronze_batch
from tillhouse.operators.facts import LOADABLE, resolve_dimension_keys
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.star import denormalize_sales
from tillhouse.plans.loading import accounting, drills, maintenance, steps
from tillhouse.plans.loading.from_landing import load_landing
from tillhouse.plans.loading.loader import BatchOutcome, load_batches
from tillhouse.plans.reports import analyst_sql
from tillhouse.schema import (
    BRANCHES,
    BRONZE,
    FACTS,
    FEED,
    LANDING_ARCHIVE,
    PRODUCT_LINES,
    SILVER_TABLES,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.landing import IS_CSV, unpack_archive
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import (
    find_tables,
    read_table,
    read_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from tillhouse.sources.warehouse import Release, Warehouse

logger = logging.getLogger(__name__)

_REVENUE = amount_to_double(exact_sum("total"))


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new, validated warehouse from the landing CSV folders and return its sales."""
    warehouse, _ = _build_warehouse_from_landing(spark, data_dir)
    return _read_stored_sales(warehouse).drop("sales_key")


def load_and_report_top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder and report each branch's top product lines."""
    warehouse, outcomes = _build_warehouse_from_landing(spark, data_dir)
    row_counts = [
        outcome.validation.row_counts for outcome in outcomes if outcome.validation
    ]
    zero_counts = {table.name: 0 for table in WAREHOUSE_TABLES}
    logger.info(
        "The warehouse now holds %s", row_counts[-1] if row_counts else zero_counts
    )
    tables = find_tables(spark, warehouse.root.uri, *WAREHOUSE_TABLES)
    return analyst_sql.run(spark, "top_product_lines", tables)


def landing_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a landing folder into the silver tables and return all sales.

    The last delivery arrives after the first run. The third run is a no-op.
    """
    warehouse = create_working_copy(spark, data_dir, *SILVER_TABLES)
    archive = read_table(spark, data_dir, LANDING_ARCHIVE)
    latest_micros = archive.selectExpr("unix_micros(max(delivered_at))").first()[0]
    is_latest = f"delivered_at = timestamp_micros({latest_micros or 0})"
    with Scratch(spark) as scratch:
        landing = scratch / "landing"
        unpack_archive(archive.filter(f"NOT {is_latest}"), landing)
        if not archive.filter(f"NOT {is_latest} AND {IS_CSV}").isEmpty():
            load_landing(spark, landing, warehouse.root.uri)
        unpack_archive(archive.filter(is_latest), landing)
        load_landing(spark, landing, warehouse.root.uri)
        load_landing(spark, landing, warehouse.root.uri)
    return _read_stored_sales(warehouse)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the feed's deliveries into the silver tables and return all sales."""
    warehouse = create_working_copy(spark, data_dir, *SILVER_TABLES)
    load_batches(warehouse, _read_feed_batches(spark, data_dir))
    return _read_stored_sales(warehouse)


def late_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with its second delivery arriving last and return the inserted sales.

    All deliveries are then replayed to simulate a scheduler retry, which is a no-op.
    """
    warehouse = create_working_copy(spark, data_dir, *SILVER_TABLES)
    feed = _read_feed_batches(spark, data_dir)
    before = warehouse.latest()
    earliest_batches = (
        feed.selectExpr("unix_micros(batch_at) AS micros")
        .distinct()
        .orderBy("micros")
        .take(2)
    )
    is_late = (
        f"batch_at = timestamp_micros({earliest_batches[1].micros})"
        if len(earliest_batches) > 1
        else "false"
    )
    for batch_filter in (f"NOT {is_late}", is_late, "true"):
        load_batches(Warehouse(spark, warehouse.root.uri), feed.filter(batch_filter))

    after = warehouse.latest()
    new_facts = skew_safe_join(
        after.added_since(before, FACTS.name), after.read(BRANCHES.name), "branch_key"
    )
    return skew_safe_join(
        new_facts, after.read(PRODUCT_LINES.name), "product_line_key"
    ).select(
        *("row_hash", "sales_key", "product_line_name"),
        *("branch_code", "city", "valid_from", "is_current"),
        *("txn_date", "total", "rating", "payment", "loaded_at"),
    )


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load twice, complete it and rerun it, then return fact totals per branch version."""
    warehouse = create_working_copy(spark, data_dir, *WAREHOUSE_TABLES)
    before = warehouse.latest()
    for warehouse_cls in (
        drills.FailBeforeFactWrite,
        drills.FailDuringFactWrite,
        Warehouse,
        Warehouse,
    ):
        drills.attempt_load(warehouse, warehouse_cls)

    after = warehouse.latest()
    new_fact_counts = (
        after.added_since(before, FACTS.name).groupBy("branch_key").count()
    )
    return (
        _summarize_branch_versions(after)
        .join(new_fact_counts, "branch_key", "left")
        .selectExpr(
            "branch_code",
            "valid_from",
            "city",
            "valid_to",
            "is_current",
            "fact_count",
            "coalesce(count, 0) AS new_fact_count",
            "revenue",
        )
    )


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show atomicity by summarizing the silver tables around a failed and a successful load."""
    warehouse = create_working_copy(spark, data_dir, *WAREHOUSE_TABLES)
    snapshots = {"before": warehouse.latest()}
    drills.attempt_load(warehouse, drills.FailBeforeFactWrite)
    snapshots["after_failure"] = warehouse.latest()
    drills.attempt_load(warehouse)
    snapshots["after_success"] = warehouse.latest()

    table_stats = [
        release.read(table.name).selectExpr(
            f"'{phase}' AS moment",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"max({table.columns[0]}) AS max_key",
            f"{'count_if(is_current <> 1)' if table is BRANCHES else '0L'} AS closed_rows",
        )
        for phase, release in snapshots.items()
        for table in SILVER_TABLES
    ]
    return reduce(DataFrame.union, table_stats)


def load_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's load status and record counts by outcome."""
    tables = read_tables(spark, data_dir, PRODUCT_LINES, BRANCHES, FACTS)
    return accounting.build_run_ledger(_read_feed_batches(spark, data_dir), *tables)


def bronze_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the latest valid delivery."""
    warehouse = create_working_copy(spark, data_dir, BRONZE)
    return steps.refresh_bronze(warehouse, _read_feed_batches(spark, data_dir)).read(
        BRONZE.name
    )


def product_line_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new product lines from the staged batch into the product line dimension."""
    warehouse = create_working_copy(spark, data_dir, PRODUCT_LINES)
    return steps.insert_product_lines(
        warehouse, _read_staged_batch(spark, data_dir)
    ).read(PRODUCT_LINES.name)


def branch_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch into the SCD Type 2 branch dimension, versioning city changes."""
    warehouse = create_working_copy(spark, data_dir, BRANCHES)
    return steps.upsert_branches(warehouse, _read_staged_batch(spark, data_dir)).read(
        BRANCHES.name
    )


def branch_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the branch history from the latest record per branch in each delivery."""
    release = steps.rebuild_branches(
        create_scratch_warehouse(spark),
        _read_feed_batches(spark, data_dir),
        "record_id",
    )
    return release.read(BRANCHES.name).drop("created_at")


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current city and surrogate key for each branch code."""
    return dimensions.get_current_versions(
        dimensions.BRANCH, read_table(spark, data_dir, BRANCHES)
    )


def resolved_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadable staged rows with their resolved dimension keys."""
    resolved = resolve_dimension_keys(
        *read_tables(spark, data_dir, BRONZE, PRODUCT_LINES, BRANCHES)
    )
    columns = [column for column in FACTS.columns if column in resolved.columns]
    return resolved.filter(LOADABLE).selectExpr(*columns)


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged sales that are not already loaded and return the new facts."""
    warehouse = create_working_copy(spark, data_dir, FACTS)
    before = warehouse.latest()
    product_lines, branches = read_tables(spark, data_dir, PRODUCT_LINES, BRANCHES)
    after = steps.append_facts(
        warehouse, _read_staged_batch(spark, data_dir), product_lines, branches
    )
    return after.added_since(before, FACTS.name)


def fact_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that cannot be loaded as facts against the current dimensions."""
    resolved = resolve_dimension_keys(
        *read_tables(spark, data_dir, BRONZE, PRODUCT_LINES, BRANCHES)
    )
    steps.log_missing_dimensions(resolved)
    return accounting.get_rejected_rows(resolved)


def rejected_rows_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defer sales for unknown branches and release them once a delivery supplies the city."""
    release = accounting.defer_unknown_branch_sales(
        create_scratch_warehouse(spark),
        _read_feed_batches(spark, data_dir),
        read_table(spark, data_dir, BRANCHES),
    )
    deferred = release.read(accounting.RELEASED_RECORDS).union(
        release.read(accounting.PENDING_RECORDS)
    )
    return deferred.select(
        "record_id", "row_hash", "branch", "total", "held_at", "released_at", "city"
    )


def fact_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections from redelivered records into the fact table and flag the updated rows."""
    warehouse = create_working_copy(spark, data_dir, FACTS, by_month=True)
    release = maintenance.merge_corrections(
        warehouse, _read_feed_batches(spark, data_dir)
    )
    corrections = release.read(maintenance.CORRECTIONS).select("sales_key", "corrected")
    return skew_safe_join(
        release.read(FACTS.name), corrections, "sales_key", "left"
    ).selectExpr(
        "sales_key",
        "row_hash",
        "total",
        *maintenance.CORRECTABLE_COLUMNS,
        "coalesce(corrected, false) AS corrected",
    )


def product_line_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge misspelled product lines and return each sale's line, with the old name if remapped."""
    warehouse = create_working_copy(
        spark, data_dir, PRODUCT_LINES, FACTS, by_month=True
    )
    original_facts = (
        warehouse.latest()
        .read(FACTS.name)
        .selectExpr("*", "product_line_key AS old_key")
    )
    release = maintenance.merge_product_lines(warehouse)
    remapped = skew_safe_join(
        original_facts, release.read(maintenance.MERGED_PRODUCT_LINES), "old_key"
    )
    product_lines = release.read(PRODUCT_LINES.name)
    sales = skew_safe_join(
        release.read(FACTS.name), product_lines, "product_line_key", "left"
    )
    return sales.join(
        remapped.select("sales_key", "old_name"), "sales_key", "left"
    ).select(
        "sales_key",
        "row_hash",
        "total",
        "product_line_key",
        "product_line_name",
        "old_name",
    )


def fact_monthly_store(
    spark: SparkSession,
    data_dir: str,
    second_run_from: datetime = datetime(2023, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Write month-partitioned facts in two runs, compact them and return monthly control totals."""
    warehouse = create_scratch_warehouse(spark)
    facts = read_table(spark, data_dir, FACTS)
    maintenance.append_by_month(
        warehouse, facts.filter(f"loaded_at < {instant(second_run_from)}")
    )
    maintenance.append_by_month(
        warehouse, facts.filter(f"loaded_at >= {instant(second_run_from)}")
    )
    return (
        maintenance.compact_facts(warehouse)
        .read(FACTS.name)
        .groupBy(*alias_exprs(month=month_start("txn_date")))
        .agg(
            *alias_exprs(
                fact_count="count(*)",
                load_count="count(DISTINCT loaded_at)",
                first_date="min(txn_date)",
                last_date="max(txn_date)",
                min_hash="min(row_hash)",
                max_hash="max(row_hash)",
                revenue=_REVENUE,
            )
        )
        .selectExpr(f"{year_month('month')} AS year_month", "* EXCEPT (month)")
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2023, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Roll back loads at or after `cutoff` and return fact totals per remaining branch version."""
    warehouse = create_working_copy(spark, data_dir, *SILVER_TABLES, by_month=True)
    return _summarize_branch_versions(maintenance.roll_back(warehouse, cutoff))


def _read_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_feed_batches(read_table(spark, data_dir, FEED))


def _read_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_bronze_batch(read_table(spark, data_dir, BRONZE))


def _build_warehouse_from_landing(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, list[BatchOutcome]]:
    warehouse = create_scratch_warehouse(spark)
    with Scratch(spark) as scratch:
        unpack_archive(
            read_table(spark, data_dir, LANDING_ARCHIVE), scratch / "landing"
        )
        return warehouse, load_landing(spark, scratch / "landing", warehouse.root.uri)


def _read_stored_sales(warehouse: Warehouse) -> DataFrame:
    tables = read_tables(
        warehouse.spark, warehouse.root.uri, FACTS, BRANCHES, PRODUCT_LINES
    )
    return denormalize_sales(*tables)


def _summarize_branch_versions(release: Release) -> DataFrame:
    facts = release.read(FACTS.name)
    branch_totals = facts.groupBy("branch_key").agg(
        *alias_exprs(facts="count(*)", revenue=_REVENUE)
    )
    versions = release.read(BRANCHES.name).drop("created_at")
    return versions.join(branch_totals, "branch_key", "left").selectExpr(
        *versions.columns, "coalesce(facts, 0) AS fact_count", "revenue"
    )
