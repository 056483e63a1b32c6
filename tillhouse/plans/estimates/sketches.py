"""Approximate distinct counts, quantiles and membership tests using bounded-size sketches."""

from pyspark.sql import DataFrame

from tillhouse.functions import cells, alias_exprs
from tillhouse.functions.amounts import finite
from tillhouse.functions.times import year_month
from tillhouse.operators import bloom
from tillhouse.operators.star import with_branch_code, with_month
from tillhouse.schema import RECORD_COLUMNS
from tillhouse.sources.warehouse import Release, Warehouse

INVOICE_SKETCHES = "invoice_sketches"
BLOOM_FILTER = "known_hash_filter"

# Release metadata key for the Bloom filter size, in words.
BLOOM_FILTER_WORDS = "known_hash_filter_words"

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Limits the relative rank error of approximate quantiles to 1/4000.
_QUANTILE_ACCURACY = 4000


def publish_invoice_sketches(
    warehouse: Warehouse, facts: DataFrame, branches: DataFrame
) -> Release:
    """Publish a sales count and a mergeable HLL sketch of invoice IDs per branch and month."""
    sketches = (
        with_branch_code(with_month(facts.filter("invoice_id IS NOT NULL")), branches)
        .selectExpr(
            "branch_code", "month", f"{_fingerprint_expr('invoice_id')} AS invoice"
        )
        .groupBy("branch_code", "month")
        .agg(
            *alias_exprs(
                sales="count(*)", sketch=f"hll_sketch_agg(invoice, {_REGISTER_BITS})"
            )
        )
        .selectExpr(f"{year_month('month')} AS year_month", "* EXCEPT (month)")
    )
    return (
        warehouse.latest()
        .replacing(warehouse.write(INVOICE_SKETCHES, sketches))
        .publish()
    )


def estimate_invoice_counts(release: Release) -> DataFrame:
    """Estimate distinct invoices over a cube of branch and month, using only stored sketches."""
    return (
        release.read(INVOICE_SKETCHES)
        .cube("branch_code", "year_month")
        .agg(
            *alias_exprs(
                grain="array('branch_month', 'branch', 'month', 'all')[int(grouping_id())]",
                transaction_count="sum(sales)",
                invoice_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .fillna("ALL", ["branch_code", "year_month"])
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def estimate_spend_quantiles(facts: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale totals per product line."""
    quantiles_expr = (
        f"percentile_approx(total, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        facts.filter(f"{finite('total')} IS NOT NULL")
        .groupBy("product_line_key")
        .agg(*alias_exprs(sale_count="count(*)", q=quantiles_expr))
        .join(product_lines, "product_line_key")
        .selectExpr(
            "product_line_name",
            "sale_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def profile_feed(feed: DataFrame) -> DataFrame:
    """Return the missing count, max length and distinct estimate per delivery and raw column."""
    profile_exprs = [f"""struct(
            '{column}' AS column_name,
            count_if({column} IS NULL) AS missing_count,
            bigint(max(length({column}))) AS max_length,
            hll_sketch_estimate(hll_sketch_agg({_fingerprint_expr(column)}, {_REGISTER_BITS}))
                AS distinct_estimate)""" for column in RECORD_COLUMNS]
    return (
        feed.selectExpr(
            "delivered_at", *(f"{cells.text(c)} AS {c}" for c in RECORD_COLUMNS)
        )
        .groupBy("delivered_at")
        .agg(*alias_exprs(profiles=f"array({', '.join(profile_exprs)})"))
        .selectExpr("delivered_at", "inline(profiles)")
    )


def publish_bloom_filter(warehouse: Warehouse, facts: DataFrame) -> Release:
    """Publish a Bloom filter of all fact hashes, using about three bytes per fact."""
    word_count = bloom.required_word_count(facts.count())
    filter_table = warehouse.write(
        BLOOM_FILTER, bloom.build_bloom_filter(facts, "row_hash", word_count)
    )
    return (
        warehouse.latest()
        .replacing(filter_table)
        .publish(**{BLOOM_FILTER_WORDS: word_count})
    )


def screen_hashes(release: Release, records: DataFrame) -> DataFrame:
    """Add `maybe_loaded` using only the stored Bloom filter. False guarantees the sale is new."""
    bloom_filter = release.read(BLOOM_FILTER)
    word_count = release.notes[BLOOM_FILTER_WORDS]
    return bloom.probe_bloom_filter(
        records, "row_hash", bloom_filter, word_count, "maybe_loaded"
    )


def _fingerprint_expr(column: str) -> str:
    """Return a SQL expression that hashes a string column to an integer, preserving nulls.

    Sketches would otherwise ignore empty strings, and integers are faster to sort.
    """
    return f"IF({column} IS NULL, NULL, xxhash64({column}))"
