"""Ingestion jobs for a data directory's archived landing files and raw point-of-sale feed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.batches import prepare_feed_batches, validate_batches
from tillhouse.plans.ingest import feed, landing
from tillhouse.schema import BRONZE, FEED
from tillhouse.sources.landing import list_files
from tillhouse.sources.tables import (
    read_table,
    restore_landing,
    create_scratch_warehouse,
)


def landing_file_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the largest CSV file in each export folder for loading, searching recursively."""
    return landing.select_largest_csv_files(
        list_files(spark, restore_landing(spark, data_dir))
    )


def landing_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landing CSV files into one typed DataFrame with each record's source file path."""
    return landing.read_landing(spark, restore_landing(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing CSV file for schema drift before loading."""
    _, layouts = landing.inspect_landing(spark, restore_landing(spark, data_dir))
    return layouts.selectExpr(
        "file_path",
        "header_cells",
        "missing_columns",
        "doubled_columns",
        "extra_headers",
        "long_records",
        "readable",
    )


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's raw strings into typed records, each with an identifying row hash."""
    return prepare_feed_batches(read_table(spark, data_dir, FEED)).selectExpr(
        "record_id", *BRONZE.columns
    )


def feed_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null during cleaning, per delivery and typed column."""
    return feed.summarize_parse_failures(read_table(spark, data_dir, FEED))


def batch_constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery can be loaded and count its constraint violations."""
    validations = validate_batches(
        prepare_feed_batches(read_table(spark, data_dir, FEED))
    )
    return validations.withColumnRenamed("batch_at", "delivered_at").drop("digest")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records individually and return the outcome of every record."""
    release = feed.quarantine_invalid_records(
        create_scratch_warehouse(spark), read_table(spark, data_dir, FEED)
    )
    id_columns = ["record_id", "delivered_at", "row_hash"]
    accepted = release.read(feed.ACCEPTED_RECORDS).selectExpr(
        *id_columns, "'accepted' AS outcome"
    )
    return accepted.union(
        release.read(feed.QUARANTINED_RECORDS).selectExpr(*id_columns, "outcome")
    )
