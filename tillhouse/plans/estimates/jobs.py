"""Estimation jobs over a data directory's warehouse tables and raw feed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.estimates import sampling, sketches
from tillhouse.schema import BRANCHES, BRONZE, FACTS, FEED, PRODUCT_LINES
from tillhouse.sources.tables import read_table, read_tables, create_scratch_warehouse


def approx_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices per branch and month, and in total, from stored sketches."""
    tables = read_tables(spark, data_dir, FACTS, BRANCHES)
    release = sketches.publish_invoice_sketches(
        create_scratch_warehouse(spark), *tables
    )
    return sketches.estimate_invoice_counts(release)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper-tail quantiles of sale amounts for each product line."""
    return sketches.estimate_spend_quantiles(
        *read_tables(spark, data_dir, FACTS, PRODUCT_LINES)
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw delivery: missing values, maximum length and distinct count per column."""
    return sketches.profile_feed(read_table(spark, data_dir, FEED))


def approx_known_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify staged rows that are definitely new, using a stored Bloom filter of fact hashes."""
    bronze, facts = read_tables(spark, data_dir, BRONZE, FACTS)
    release = sketches.publish_bloom_filter(create_scratch_warehouse(spark), facts)
    return sketches.screen_hashes(release, bronze.select("row_hash"))


def fact_sample_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample of sales, stratified by branch."""
    return sampling.sample_by_branch(*read_tables(spark, data_dir, FACTS, BRANCHES))
