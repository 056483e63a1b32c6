"""Tests for the output of the quarantine, deferral, deduplication and audit jobs."""

from tests.builders import utc_timestamp, make_df
from tests.comparing import collect_sorted_rows
from tillhouse.operators.batches import prepare_feed_batches
from tillhouse.plans.ingest import feed
from tillhouse.plans.loading import accounting
from tillhouse.plans.quality import audits, migration
from tillhouse.schema import BRANCHES, FACTS, FEED, MIGRATED_FACTS


def test_quarantine_preserves_raw_values_and_accepts_first_valid_duplicate(
    spark, warehouse
):
    duplicates = [
        {"invoice_id": "I-1", "quantity": quantity} for quantity in ("2.5", "+2", "3.0")
    ]
    release = feed.quarantine_invalid_records(
        warehouse, make_df(spark, FEED, *duplicates)
    )
    assert collect_sorted_rows(
        release.read(feed.ACCEPTED_RECORDS), "record_id", "quantity"
    ) == [(2, 2)]
    assert collect_sorted_rows(
        release.read(feed.QUARANTINED_RECORDS), "quantity", "outcome"
    ) == [
        ("2.5", "fractional_quantity"),
        ("3.0", "repeated"),
    ]


def test_released_and_pending_records_are_stored_separately(spark, warehouse):
    records_df = make_df(
        spark,
        FEED,
        {"branch": "B", "city": None},
        {"branch": "C", "city": None},
        {"branch": "B", "city": "Eastvale", "delivered_at": utc_timestamp(4)},
    )
    branches_df = make_df(spark, BRANCHES, {})
    release = accounting.defer_unknown_branch_sales(
        warehouse, prepare_feed_batches(records_df), branches_df
    )
    columns = ["branch", "city", "released_at"]
    released_df, pending_df = map(
        release.read, (accounting.RELEASED_RECORDS, accounting.PENDING_RECORDS)
    )
    assert collect_sorted_rows(released_df, *columns) == [
        ("B", "Eastvale", utc_timestamp(4))
    ]
    assert collect_sorted_rows(pending_df, *columns) == [("C", None, None)]


def test_deduplication_keeps_lowest_key_and_all_null_hash_rows(spark):
    rows = [("a", None), ("a", 7), ("a", 5), ("a", 5), ("A", 9), (None, 1), (None, 1)]
    facts_df = make_df(
        spark, MIGRATED_FACTS, *({"row_hash": h, "sales_key": key} for h, key in rows)
    )
    deduplicated_df, audit_df = migration.deduplicate(facts_df)
    assert collect_sorted_rows(deduplicated_df, "row_hash", "sales_key") == [
        ("A", 9),
        ("a", 5),
        (None, 1),
        (None, 1),
    ]
    assert collect_sorted_rows(audit_df, "row_hash", "copies", "kept_sales_key") == [
        ("a", 4, 5)
    ]


def test_amount_audit_tolerates_difference_of_exactly_one_cent(spark):
    facts_df = make_df(
        spark, FACTS, {"total": 21.01}, {"total": 21.01004}, {"total": 21.01005}
    )
    assert collect_sorted_rows(
        audits.find_inconsistent_amounts(facts_df), "sales_key", "total_gap"
    ) == [(3, 0.0101)]
