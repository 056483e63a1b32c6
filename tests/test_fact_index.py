"""Tests that incremental loads and micro-batches give full-table results without reading existing facts."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from tests.builders import utc_timestamp, make_df
from tests.comparing import collect_sorted_rows
from tillhouse.operators.batches import prepare_feed_batches
from tillhouse.plans.loading import fact_index, maintenance, steps
from tillhouse.plans.loading.loader import load_batches
from tillhouse.plans.quality.suite import validate
from tillhouse.schema import BRANCHES, FACTS, FEED, PRODUCT_LINES, WAREHOUSE_TABLES
from tillhouse.sources import months
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import find_tables, import_tables
from tillhouse.streaming import totals

RESENT = {"invoice_id": "Resent"}


@contextmanager
def unreadable(folder: str):
    """Temporarily zero out the existing Parquet files in `folder` so that reading them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in Path(folder.removeprefix("file:")).rglob("part-*")
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.fixture(params=["one folder", "month folders"])
def stocked(request, spark, warehouse, monkeypatch):
    """Return a warehouse seeded with 2020 facts that fail data quality checks.

    The duplicated row hash matches that of a feed record dated 2023.
    """
    if request.param == "month folders":
        monkeypatch.setattr(months, "MIN_SALES_TO_SPLIT", 0)
    resent_hash = prepare_feed_batches(make_df(spark, FEED, RESENT)).first().row_hash
    violations = [
        {"row_hash": resent_hash},
        {"row_hash": resent_hash},
        {"branch_key": 9},
        {"total": -1.0},
    ]
    facts = [
        {**violation, "txn_date": date(2020, month, 1)}
        for month, violation in enumerate(violations, 1)
    ]
    rows_by_table = {FACTS: facts, BRANCHES: [{}], PRODUCT_LINES: [{}]}
    tables = {
        table.name: make_df(spark, table, *rows)
        for table, rows in rows_by_table.items()
    }
    import_tables(warehouse, tables, by_month=request.param == "month folders")
    return warehouse


def test_incremental_load_validates_full_table_without_reading_existing_facts(
    spark, stocked
):
    load_batches(
        stocked, prepare_feed_batches(make_df(spark, FEED, {"invoice_id": "First"}))
    )
    maintenance.compact_facts(stocked)
    records = [
        RESENT,
        {"invoice_id": "First"},
        {"invoice_id": "Second", "rating": "11"},
    ]
    second_feed_df = make_df(
        spark,
        FEED,
        *({**record, "delivered_at": utc_timestamp(4)} for record in records)
    )
    with unreadable(stocked.root / FACTS.name):
        (outcome,) = load_batches(stocked, prepare_feed_batches(second_feed_df))

    tables = find_tables(spark, stocked.root.uri, *WAREHOUSE_TABLES)
    assert outcome.validation == validate(spark, tables)
    failed_checks = [check for check in outcome.validation.checks if not check.passed]
    assert {check.check_name: check.observed for check in failed_checks} == {
        "duplicate_hashes": 1,
        "orphan_branch": 1,
        "negative_money": 1,
        "rating_range": 1,
    }
    new_facts_df = tables[FACTS.name].filter("sales_key > 4")
    assert collect_sorted_rows(new_facts_df, "sales_key", "invoice_id") == [
        (5, "First"),
        (6, "Second"),
    ]


def test_append_facts_uses_and_updates_index(spark, stocked):
    indexed_release = fact_index.ensure_indexed(stocked.latest())
    dimensions = indexed_release.read(PRODUCT_LINES.name), indexed_release.read(
        BRANCHES.name
    )
    batch_df = prepare_feed_batches(make_df(spark, FEED, RESENT, {"invoice_id": "New"}))
    for _ in range(2):
        with unreadable(stocked.root / FACTS.name):
            release = steps.append_facts(stocked, batch_df, *dimensions)
    new_facts_df = release.added_since(indexed_release, FACTS.name)
    assert collect_sorted_rows(new_facts_df, "sales_key", "invoice_id") == [(5, "New")]


def test_second_micro_batch_does_not_read_existing_facts(spark, stocked):
    release = stocked.latest()
    existing_facts_df = release.read(FACTS.name)
    with Scratch(spark) as scratch:
        release = totals.update_dashboard(
            make_df(spark, FEED, {}), release, scratch, earlier=existing_facts_df
        )
        with unreadable(stocked.root / FACTS.name):
            feed_df = make_df(spark, FEED, {}, RESENT, {})
            release = totals.update_dashboard(
                feed_df, release, scratch, earlier=existing_facts_df
            )
    assert collect_sorted_rows(release.read(totals.DASHBOARD), "transactions") == [(6,)]
