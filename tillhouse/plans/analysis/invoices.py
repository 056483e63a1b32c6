"""Invoice and market basket analysis. An invoice consists of the sale lines with its invoice id."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import (
    sum_amount_structs,
    amount_to_double,
    exact_sum,
    amount_or_zero,
    ratio,
    times,
)
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordered import compute_exact_medians
from tillhouse.operators.star import with_branch_code
from tillhouse.sources.scratch import materialize


def compute_basket_metrics(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute invoice count, mean line count, and mean, median and maximum value per branch."""
    value_counts = materialize(
        _aggregate_invoices(facts, branches)
        .groupBy("branch_code", *alias_exprs(value=amount_or_zero("value")))
        .agg(*alias_exprs(invoices="count(*)", lines="sum(line_count)"))
    )
    metrics = value_counts.groupBy("branch_code").agg(
        *alias_exprs(
            invoice_count="sum(invoices)",
            avg_lines=ratio("sum(lines)", "sum(invoices)"),
            avg_value=ratio(
                amount_to_double(sum_amount_structs(times("value", "invoices"))),
                "sum(invoices)",
            ),
            max_value=amount_to_double("max(value)"),
        )
    )
    medians = compute_exact_medians(value_counts, "branch_code", "value", "invoices")
    return metrics.join(medians, "branch_code").selectExpr(
        "* EXCEPT (median, max_value)", "median AS median_value", "max_value"
    )


def get_top_invoices(
    facts: DataFrame, branches: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top `count` invoices ranked by value, breaking ties by branch and invoice id."""
    return (
        _aggregate_invoices(facts, branches)
        .filter(f"{amount_to_double('value')} IS NOT NULL")
        .orderBy(desc("value"), "branch_code", "invoice_id")
        .limit(count)
        .selectExpr(
            "bigint(row_number() OVER (ORDER BY value DESC, branch_code, invoice_id)) AS place",
            "branch_code",
            "invoice_id",
            f"{amount_to_double('value')} AS invoice_value",
            "line_count",
            "first_date",
        )
        .orderBy("place")
    )


def compute_product_line_lift(facts: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of product lines bought together.

    To avoid a self-join on sale lines, baskets are reduced to sets of product lines and identical
    sets are grouped first. No set generates more pairs than the result has rows.
    """
    matched_facts = skew_safe_join(
        facts, product_lines, "product_line_key", "left_semi"
    )
    itemset_counts = materialize(_build_baskets(matched_facts).groupBy("items").count())
    exploded = itemset_counts.selectExpr("*", "posexplode(items) AS (position, one)")
    item_counts = (
        exploded.groupBy(*alias_exprs(product_line_key="one"))
        .agg(*alias_exprs(baskets="sum(count)"))
        .join(product_lines, "product_line_key")
        .selectExpr(
            "product_line_key", "struct(product_line_name AS name, baskets) AS line"
        )
    )
    return (
        exploded.selectExpr(
            "one", "explode(slice(items, 1, position)) AS other", "count"
        )
        .groupBy("one", "other")
        .agg(*alias_exprs(pair_baskets="sum(count)"))
        .join(item_counts.toDF("one", "one_line"), "one")
        .join(item_counts.toDF("other", "other_line"), "other")
        .selectExpr(
            "*",
            "least(one_line, other_line) AS a",
            "greatest(one_line, other_line) AS b",
        )
        .withColumn("all_baskets", itemset_counts.selectExpr("sum(count)").scalar())
        .selectExpr(
            "a.name AS line_a",
            "b.name AS line_b",
            "pair_baskets",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
            "double(pair_baskets) * all_baskets / (double(a.baskets) * b.baskets) AS lift",
        )
    )


def find_frequent_itemsets(
    facts: DataFrame, min_baskets: int = 10, min_support: float = 0.002
) -> DataFrame:
    """Find product line itemsets of any size that meet both thresholds, using FP-growth."""
    baskets = materialize(_build_baskets(facts))
    basket_count = baskets.count()
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * basket_count), 1
    )
    # FPGrowth rounds support * basket_count up, so subtracting 0.5 yields exactly `min_count`.
    support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    num_partitions = facts.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(f"freq >= {min_count}").select(
        *alias_exprs(
            product_line_keys="array_join(CAST(sort_array(items) AS array<string>), ',')",
            set_size="bigint(size(items))",
            basket_count="freq",
            support=ratio("freq", str(basket_count)),
        )
    )


def _aggregate_invoices(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate by branch and invoice id, so each branch counts only its own invoice lines."""
    return (
        with_branch_code(facts.filter("invoice_id IS NOT NULL"), branches)
        .groupBy("branch_code", "invoice_id")
        .agg(
            *alias_exprs(
                value=exact_sum("total"),
                line_count="count(*)",
                first_date="min(txn_date)",
            )
        )
    )


def _build_baskets(facts: DataFrame) -> DataFrame:
    """Collect the sorted, distinct product line keys per invoice id, across branches and dates.

    Basket size is bounded by the number of product lines, however many lines an invoice has.
    """
    return (
        facts.filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(*alias_exprs(items="sort_array(collect_set(product_line_key))"))
        .drop("invoice_id")
    )
