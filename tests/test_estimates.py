"""Tests that approximate results are within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right

from tests.comparing import query_duckdb, collect_sorted_rows
from tillhouse.expected_sql import load_expected_sql
from tillhouse.operators import bloom
from tillhouse.plans.estimates import jobs, sketches


def rows_to_dict(rows) -> dict:
    return {tuple(row)[:-1]: tuple(row)[-1] for row in rows}


def pair_estimates_with_exact(result_df, data_dir, query_name) -> list[tuple[int, int]]:
    """Return (estimate, exact) pairs from the last column, asserting that all other columns match."""
    estimates = rows_to_dict(collect_sorted_rows(result_df))
    exact_values = rows_to_dict(
        map(dict.values, query_duckdb(data_dir, load_expected_sql(query_name)))
    )
    assert estimates.keys() == exact_values.keys()
    return [(estimates[key], exact_values[key]) for key in exact_values]


def test_approx_invoice_counts_are_within_tolerance(spark, data_dir):
    result_df = jobs.approx_invoice_counts(spark, data_dir)
    for estimate, exact in pair_estimates_with_exact(
        result_df, data_dir, "exact_invoice_counts"
    ):
        assert abs(estimate - exact) <= max(1, 0.03 * exact)


def test_invoice_sketches_have_bounded_size_and_count_shared_invoices_once(
    spark, warehouse
):
    facts_df = spark.range(400_000).selectExpr(
        "string(id div 2) AS invoice_id",
        "id % 2 AS branch_key",
        "DATE '2023-01-05' AS txn_date",
    )
    branches_df = spark.range(2).selectExpr(
        "id AS branch_key", "string(id) AS branch_code"
    )
    release = sketches.publish_invoice_sketches(warehouse, facts_df, branches_df)
    sketch_rows = release.read(sketches.INVOICE_SKETCHES).collect()
    assert all(len(row.sketch) < 17_000 for row in sketch_rows)
    for row in sketches.estimate_invoice_counts(release).collect():
        assert abs(row.invoice_estimate - 200_000) < 6_000


def test_approx_feed_profile_is_within_tolerance(spark, data_dir):
    result_df = jobs.approx_feed_profile(spark, data_dir)
    for estimate, exact in pair_estimates_with_exact(
        result_df, data_dir, "exact_feed_profile"
    ):
        assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_spend_quantiles_are_within_rank_tolerance(spark, data_dir):
    product_lines = query_duckdb(
        data_dir,
        """SELECT list(total ORDER BY total) AS totals
        FROM silver_fact_sales JOIN silver_dim_product_line USING (product_line_key)
        WHERE isfinite(total) GROUP BY product_line_name ORDER BY product_line_name""",
    )
    actual = collect_sorted_rows(jobs.approx_spend_quantiles(spark, data_dir))
    for (_, count, *estimates), product_line in zip(actual, product_lines, strict=True):
        totals = product_line["totals"]
        tolerance = 0.001 * count + 1
        assert count == len(totals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_known_hashes_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    existing_hashes = {
        row["row_hash"] for row in query_duckdb(data_dir, "FROM silver_fact_sales")
    }
    staged_hashes = [
        row["row_hash"] for row in query_duckdb(data_dir, "FROM bronze_sales_raw")
    ]
    actual = collect_sorted_rows(jobs.approx_known_hashes(spark, data_dir))
    assert [row_hash for row_hash, _ in actual] == sorted(staged_hashes)
    assert all(
        might_contain
        for row_hash, might_contain in actual
        if row_hash in existing_hashes
    )
    new_hash_flags = [
        might_contain
        for row_hash, might_contain in actual
        if row_hash not in existing_hashes
    ]
    assert sum(new_hash_flags) <= 0.02 * len(new_hash_flags) + 3


def test_bloom_filter_has_no_false_negatives_and_under_one_percent_false_positives(
    spark,
):
    values_df = spark.range(100_000).selectExpr(
        "string(id) AS value", "id < 50000 AS known"
    )
    word_count = bloom.required_word_count(50_000)
    bloom_filter = bloom.build_bloom_filter(
        values_df.filter("known"), "value", word_count
    )
    hits_df = bloom.probe_bloom_filter(
        values_df, "value", bloom_filter, word_count, "maybe"
    ).filter("maybe")
    counts = dict(hits_df.groupBy("known").count().collect())
    assert counts[True] == 50_000 and counts[False] < 500
