"""Boundary tests for the thresholds used in the analyses."""

from datetime import date, timedelta

from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tillhouse.plans.analysis import branches, invoices
from tillhouse.plans.estimates.sampling import sample_by_branch
from tillhouse.schema import BRANCHES, FACTS, PRODUCT_LINES


def test_zero_variance_gives_null_z_score_and_z_score_of_three_is_not_a_spike(spark):
    daily_totals = {1: [0.1] * 28 + [9.0], 2: [0.0, 10.0] * 14 + [20.0]}
    facts = [
        {
            "branch_key": key,
            "txn_date": date(2023, 1, 1) + timedelta(days=day),
            "total": total,
        }
        for key in daily_totals
        for day, total in enumerate(daily_totals[key])
    ]
    branches_df = make_df(spark, BRANCHES, {}, {"branch_key": 2, "branch_code": "B"})
    daily_df = branches.detect_revenue_spikes(
        make_df(spark, FACTS, *facts), branches_df
    )
    assert collect_sorted_rows(
        daily_df.filter("day(txn_date) = 29"), "branch_code", "z_score", "is_spike"
    ) == [
        ("A", None, False),
        ("B", 3, False),
    ]


def test_sample_size_is_one_percent_rounded_up(spark):
    facts_df = make_df(spark, FACTS, *({"row_hash": f"{n:03d}"} for n in range(201)))
    sample_df = sample_by_branch(facts_df, make_df(spark, BRANCHES, {}))
    assert collect_sorted_rows(sample_df, "row_hash", "weight") == [
        ("000", 67),
        ("001", 67),
        ("002", 67),
    ]


def test_top_invoices_break_ties_at_cutoff_by_invoice_id(spark):
    totals = [("c", 5.0), ("b", 5.0), ("a", 1.0), ("d", 2.5), ("d", 3.0), ("e", None)]
    facts_df = make_df(
        spark,
        FACTS,
        *({"invoice_id": invoice_id, "total": total} for invoice_id, total in totals),
    )
    top_invoices = invoices.get_top_invoices(
        facts_df, make_df(spark, BRANCHES, {}), count=2
    ).collect()
    assert [(row.place, row.invoice_id) for row in top_invoices] == [(1, "d"), (2, "b")]
