"""Row-level data quality audits for issues the validation suite does not cover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions import alias_exprs, to_sql_literals, rules
from tillhouse.functions.amounts import (
    sum_amount_structs,
    amount_to_double,
    exact,
    exact_sum,
    finite,
    amount_or_zero,
    ratio,
)
from tillhouse.functions.times import month_start, utc_date
from tillhouse.operators.facts import exclude_known_hashes
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.star import roll_up, with_branch_code
from tillhouse.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile a table's size and each column's type and null count in a single scan.

    Results are sorted by null count, descending. NaN and infinity count as null in double columns.
    """
    column_stats = []
    for column, dtype in df.dtypes:
        quoted_column = "`" + column.replace("`", "``") + "`"
        value_expr = finite(quoted_column) if dtype == "double" else quoted_column
        column_stats.append(
            f"struct({to_sql_literals(column, dtype)}, count(*) - count({value_expr}))"
        )
    return (
        df.selectExpr(
            f"array({', '.join(column_stats)}) AS entries", "count(*) AS row_count"
        )
        .selectExpr(
            "inline(entries) AS (column_name, data_type, null_count)",
            "row_count",
            f"{len(column_stats)}L AS column_count",
        )
        .orderBy(desc("null_count"), "column_name")
    )


def compute_coverage_by_branch(
    bronze: DataFrame, facts: DataFrame, threshold: float = 0.98
) -> DataFrame:
    """Compute each branch's share of eligible bronze rows loaded as facts, and its missing revenue.

    The suite's coverage check divides all facts ever loaded by one batch, so it misses these rows.
    """
    eligible = bronze.filter(rules.ELIGIBLE)
    missing_by_branch = (
        exclude_known_hashes(eligible, facts, bronze.count())
        .groupBy("branch")
        .agg(*alias_exprs(absent_rows="count(*)", absent_revenue=exact_sum("total")))
    )
    return (
        eligible.groupBy("branch")
        .agg(*alias_exprs(eligible_rows="count(*)"))
        .join(missing_by_branch, "branch", "left")
        .select(
            "branch",
            "eligible_rows",
            *alias_exprs(
                loaded_rows="eligible_rows - coalesce(absent_rows, 0)",
                coverage=ratio("loaded_rows", "eligible_rows"),
                passed=f"coverage >= {threshold}D",
                missing_revenue=amount_to_double(amount_or_zero("absent_revenue")),
            ),
        )
    )


def find_inconsistent_amounts(facts: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find facts whose cost, tax or total is off by more than `tolerance`.

    Returns all three differences, as exact decimal arithmetic where the values fit and falling
    back to double arithmetic on overflow.
    """
    amount_columns = ("unit_price", "cogs", "tax_5_percent", "total")

    def build_diff_exprs(price: str, cogs: str, tax: str, total: str) -> dict[str, str]:
        return {
            "cogs_gap": f"try_subtract({cogs}, try_multiply({price}, quantity))",
            "tax_gap": f"{tax} - 0.05 * {cogs}",
            "total_gap": f"{total} - {cogs} - {tax}",
        }

    exact_diffs = build_diff_exprs(*map(exact, amount_columns))
    approx_diffs = build_diff_exprs(*map(finite, amount_columns))
    # Prefilter with doubles, which rules out most facts far more cheaply than decimals. The margin
    # covers floating-point error and the skipped four-place rounding, which scales with quantity.
    error_margin = """0.0002 + 0.0001 * coalesce(abs(double(quantity)), 0)
        + 1e-14 * greatest(abs(cogs), abs(tax_5_percent), abs(total))"""
    max_diff = (
        f"greatest({', '.join(f'abs({diff})' for diff in approx_diffs.values())})"
    )
    exceeds_tolerance = [
        f"coalesce(abs({name}) > {tolerance}BD, abs({approx}) > {tolerance})"
        for name, approx in approx_diffs.items()
    ]
    output_exprs = {
        name: f"coalesce(double({name}), {approx})"
        for name, approx in approx_diffs.items()
    }
    return (
        facts.filter(f"{max_diff} + {error_margin} > {tolerance}")
        .select("*", *alias_exprs(**exact_diffs))
        .filter(" OR ".join(exceeds_tolerance))
        .select("sales_key", "txn_date", *alias_exprs(**output_exprs))
    )


def find_restated_sales(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Find sales counted more than once because several loads gave them different totals.

    The total is part of the row hash, so the loader treats a corrected sale as a new one.
    """
    business_key = [
        "invoice_id",
        "branch_code",
        "product_line_key",
        "txn_date",
        "txn_time",
    ]
    invoice_lines = with_branch_code(
        facts.filter("invoice_id IS NOT NULL"), branches
    ).selectExpr(
        *business_key,
        "sales_key",
        "total",
        "loaded_at",
        f"xxhash64({', '.join(business_key)}) AS fingerprint",
    )
    # Restatements are rare, so shuffle just the fingerprints to find candidates before full rows.
    candidates = materialize(
        invoice_lines.groupBy("fingerprint")
        .agg(*alias_exprs(reloaded="min(loaded_at) < max(loaded_at)"))
        .filter("reloaded")
    )
    sales_by_load = (
        skew_safe_join(invoice_lines, candidates, "fingerprint", "left_semi")
        .groupBy(*business_key, "loaded_at")
        .agg(
            *alias_exprs(
                first_key="min(sales_key)", lines="count(*)", value=exact_sum("total")
            )
        )
        .selectExpr(
            "*",
            f"max(loaded_at) OVER (PARTITION BY {', '.join(business_key)}) AS last_load",
        )
    )
    return (
        sales_by_load.groupBy(*business_key)
        .agg(
            *alias_exprs(
                first_sales_key="min(first_key)",
                fact_count="sum(lines)",
                load_count="count(*)",
                latest_total=amount_to_double(
                    sum_amount_structs("value", "FILTER (WHERE loaded_at = last_load)")
                ),
                superseded_total=amount_to_double(
                    sum_amount_structs("value", "FILTER (WHERE loaded_at < last_load)")
                ),
            )
        )
        .filter("load_count > 1")
        .selectExpr(
            "first_sales_key", "* EXCEPT (first_sales_key, product_line_key, txn_time)"
        )
    )


def summarize_late_arrivals(facts: DataFrame) -> DataFrame:
    """Summarize each load's sales dated before the previous load, which change reported figures."""
    daily_sales = facts.groupBy("loaded_at", "txn_date").agg(
        *alias_exprs(sales="count(*)", revenue=exact_sum("total"))
    )
    # The unpartitioned window is safe because there is only one row per load.
    loads = (
        facts.select("loaded_at")
        .distinct()
        .selectExpr(
            "*",
            f"lag({utc_date('loaded_at')}) OVER (ORDER BY loaded_at) AS previous_day",
        )
    )
    late_filter = "FILTER (WHERE txn_date < previous_day)"
    return (
        daily_sales.join(loads, "loaded_at")
        .groupBy("loaded_at")
        .agg(
            *alias_exprs(
                fact_count="sum(sales)",
                late_count=f"coalesce(sum(sales) {late_filter}, 0)",
                late_revenue=amount_to_double(
                    amount_or_zero(sum_amount_structs("revenue", late_filter))
                ),
                late_months=f"count(DISTINCT {month_start('txn_date')}) {late_filter}",
                max_lag_days=f"bigint(max(datediff({utc_date('loaded_at')}, txn_date)))",
            )
        )
    )


def find_sales_gaps(
    facts: DataFrame, branches: DataFrame, min_days: int = 7
) -> DataFrame:
    """Find branch sales gaps of at least `min_days`, which suggest closures or missing exports."""
    daily_sales = roll_up(
        facts, {"branch_key": branches}, ["branch_code", "txn_date"], sales="count(*)"
    )
    return (
        daily_sales.selectExpr(
            "*",
            "lead(txn_date) OVER (PARTITION BY branch_code ORDER BY txn_date) AS next_sale",
        )
        .withColumn("final_day", daily_sales.selectExpr("max(txn_date)").scalar())
        .select(
            "branch_code",
            *alias_exprs(
                first_day="date_add(txn_date, 1)",
                last_day="coalesce(date_sub(next_sale, 1), final_day)",
                silent_days="bigint(datediff(last_day, txn_date))",
                ongoing="next_sale IS NULL",
            ),
        )
        .filter(f"silent_days >= {min_days}")
    )


def check_history_integrity(branches: DataFrame) -> DataFrame:
    """Check that each branch's SCD Type 2 history is contiguous and has exactly one current row."""
    periods = (
        branches.filter("branch_code IS NOT NULL")
        .groupBy("branch_code", "valid_from", "valid_to")
        .agg(*alias_exprs(copies="count(*)", flagged="count_if(is_current = 1)"))
        .selectExpr(
            "*",
            """IF(valid_from IS NULL, NULL, lead(valid_from) OVER (
                PARTITION BY branch_code ORDER BY valid_from, valid_to NULLS LAST)) AS next_from""",
        )
    )
    return (
        periods.groupBy("branch_code")
        .agg(
            *alias_exprs(
                version_rows="sum(copies)",
                current_rows="sum(flagged)",
                flag_conflicts="sum(IF(valid_to IS NULL, copies - flagged, flagged))",
                gap_count="count_if(valid_to < next_from)",
                overlap_count="count_if(coalesce(valid_to > next_from, next_from IS NOT NULL))",
            )
        )
        .selectExpr(
            "*",
            "current_rows = 1 AND flag_conflicts + gap_count + overlap_count = 0 AS sound",
        )
    )


def find_invalid_facts(
    facts: DataFrame, branches: DataFrame, product_lines: DataFrame
) -> DataFrame:
    """Return the facts that fail the suite's row-level checks, with a flag for each rule."""
    flags = {
        "bad_date": rules.has_malformed_date(dict(facts.dtypes)["txn_date"]),
        "critical_null": rules.CRITICAL_NULL,
        "orphan_product": "known_product_line_key IS NULL",
        "orphan_branch": "known_branch_key IS NULL",
        "negative_money": rules.NEGATIVE_MONEY,
        "nonpositive_quantity": rules.NONPOSITIVE_QUANTITY,
        "bad_rating": rules.INVALID_RATING,
    }
    for key, dimension in (
        ("product_line_key", product_lines),
        ("branch_key", branches),
    ):
        dimension_keys = (
            dimension.select(key).distinct().selectExpr(key, f"true AS known_{key}")
        )
        facts = skew_safe_join(facts, dimension_keys, key, "left")
    return facts.select("sales_key", "row_hash", *alias_exprs(**flags)).filter(
        " OR ".join(flags)
    )
