"""Data quality jobs for the warehouse tables in a data directory and their migrated copies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.quality import audits, constraints, migration
from tillhouse.plans.quality.suite import QualitySettings, validate
from tillhouse.schema import (
    BRANCHES,
    BRONZE,
    FACTS,
    MIGRATED_BRANCHES,
    MIGRATED_FACTS,
    PRODUCT_LINES,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.tables import (
    find_tables,
    read_table,
    read_tables,
    create_scratch_warehouse,
)


def warehouse_validate(
    spark: SparkSession, data_dir: str, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Run the validation suite, log the overall result, and return one row per check."""
    validation = validate(
        spark, find_tables(spark, data_dir, *WAREHOUSE_TABLES), settings
    )
    validation.report()
    return validation.to_frame(spark)


def migrated_warehouse_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the migrated tables as an acceptance test, treating warnings as failures."""
    available_tables = find_tables(
        spark, data_dir, BRONZE, PRODUCT_LINES, MIGRATED_BRANCHES, MIGRATED_FACTS
    )
    canonical_names = {
        MIGRATED_BRANCHES.name: BRANCHES.name,
        MIGRATED_FACTS.name: FACTS.name,
    }
    tables = {
        canonical_names.get(name, name): df for name, df in available_tables.items()
    }
    validation = validate(spark, tables, QualitySettings(fail_on_warnings=True))
    validation.report()
    return validation.to_frame(spark).drop("blocks")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the four warehouse tables, reading only file footers."""
    counts = [
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        for table, df in zip(
            WAREHOUSE_TABLES, read_tables(spark, data_dir, *WAREHOUSE_TABLES)
        )
    ]
    return reduce(DataFrame.union, counts)


def warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every not-null, unique and foreign-key constraint of the four warehouse tables."""
    bronze, product_lines, branches, facts = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES
    )
    return constraints.check_constraints(
        {
            BRONZE.name: (bronze, constraints.BRONZE_CONSTRAINTS),
            PRODUCT_LINES.name: (product_lines, constraints.PRODUCT_LINE_CONSTRAINTS),
            BRANCHES.name: (branches, constraints.BRANCH_CONSTRAINTS),
            FACTS.name: (facts, constraints.FACT_CONSTRAINTS),
        },
        {"branch_key": branches, "product_line_key": product_lines},
    )


def table_constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the migrated tables against the warehouse constraints and publish those that pass."""
    branches, facts, product_lines = read_tables(
        spark, data_dir, MIGRATED_BRANCHES, MIGRATED_FACTS, PRODUCT_LINES
    )
    return constraints.publish_valid_tables(
        create_scratch_warehouse(spark),
        {
            MIGRATED_BRANCHES.name: (branches, constraints.BRANCH_CONSTRAINTS),
            MIGRATED_FACTS.name: (facts, constraints.FACT_CONSTRAINTS),
        },
        {"branch_key": branches, "product_line_key": product_lines},
    )


def fact_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the migrated facts by row hash, publish them, and summarize the duplicates."""
    deduplicated, duplicate_summary = migration.deduplicate(
        read_table(spark, data_dir, MIGRATED_FACTS)
    )
    warehouse = create_scratch_warehouse(spark)
    warehouse.latest().replacing(
        warehouse.write(MIGRATED_FACTS.name, deduplicated)
    ).publish()
    return duplicate_summary


def migration_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the migrated facts with their source and summarize the differences by month."""
    return migration.reconcile(*read_tables(spark, data_dir, FACTS, MIGRATED_FACTS))


def fact_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the migrated facts that violate a quality rule, with a flag for each rule."""
    tables = read_tables(
        spark, data_dir, MIGRATED_FACTS, MIGRATED_BRANCHES, PRODUCT_LINES
    )
    return audits.find_invalid_facts(*tables)


def branch_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each migrated branch's history for gaps, overlaps and exactly one current row."""
    return audits.check_history_integrity(
        read_table(spark, data_dir, MIGRATED_BRANCHES)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged batch's size and each column's type and null count."""
    return audits.profile_columns(read_table(spark, data_dir, BRONZE))


def batch_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure for each branch how much of the staged batch is in the fact table."""
    return audits.compute_coverage_by_branch(
        *read_tables(spark, data_dir, BRONZE, FACTS)
    )


def amount_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with an inconsistent cost, tax or total, which the loader does not validate."""
    return audits.find_inconsistent_amounts(read_table(spark, data_dir, FACTS))


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are double-counted because they were reloaded with a corrected total."""
    return audits.find_restated_sales(*read_tables(spark, data_dir, FACTS, BRANCHES))


def late_arrivals_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and revenue of late-arriving sales for each load."""
    return audits.summarize_late_arrivals(read_table(spark, data_dir, FACTS))


def branch_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a week or more in which a branch has no sales."""
    return audits.find_sales_gaps(*read_tables(spark, data_dir, FACTS, BRANCHES))
