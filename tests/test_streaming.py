"""Tests that streaming output is independent of micro-batch boundaries and crash timing."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import HEADER, utc_timestamp, make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tillhouse.plans.loading.fact_index import is_indexed
from tillhouse.plans.loading.loader import LOAD_WATERMARK, LoadSettings
from tillhouse.schema import BRANCHES, FACTS, FEED, LANDING_ARCHIVE
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Release
from tillhouse.streaming import loads, monitors, runner, totals
from tillhouse.streaming.raw_history import RAW_HISTORY
from tillhouse.streaming.replay import replay_feed, replay_landing


@pytest.mark.parametrize("waves", [1, 4])
def test_output_is_independent_of_batching_and_compaction(
    spark, awkward_dir, warehouse, monkeypatch, waves
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    branches = read_table(spark, awkward_dir, BRANCHES)

    def process_batch(batch, release, scratch):
        release = monitors.announce_branch_changes(
            batch, release, scratch, branches=branches
        )
        return totals.update_daily_revenue(batch, release, scratch)

    release = replay_feed(
        read_table(spark, awkward_dir, FEED), warehouse, process_batch, waves
    )
    assert release.number == waves
    assert len(release.tables[monitors.BRANCH_CHANGES].folders) < 3
    assert_matches_sql(
        release.read(monitors.BRANCH_CHANGES), awkward_dir, "stream_branch_changes"
    )
    daily_revenue = release.read(totals.DAILY_REVENUE).drop("revenue")
    assert_matches_sql(daily_revenue, awkward_dir, "stream_daily_revenue")


def test_late_sale_updates_running_totals_in_affected_partitions_only(spark, warehouse):
    branch_dates = [
        ("A", "1/5/2023"),
        ("A", "3/5/2023"),
        ("B", "3/6/2023"),
        ("B", "4/6/2023"),
    ]
    sales = [{"branch": branch, "txn_date": day} for branch, day in branch_dates]
    late_sale = {
        "txn_date": "2/5/2023",
        "total": "0.5",
        "delivered_at": utc_timestamp(4),
    }
    feed = make_df(spark, FEED, *sales, late_sale)
    release = replay_feed(
        feed, warehouse, totals.update_daily_revenue, whole_deliveries=True
    )
    assert collect_sorted_rows(
        release.read(totals.DAILY_REVENUE), "branch", "txn_date", "running_revenue"
    ) == [
        ("A", date(2023, 1, 5), 21),
        ("A", date(2023, 2, 5), 21.5),
        ("A", date(2023, 3, 5), 42.5),
        ("B", date(2023, 3, 6), 21),
        ("B", date(2023, 4, 6), 42),
    ]
    old_folders, new_folders = (
        warehouse.release(n).tables[totals.DAILY_REVENUE].folders for n in (1, 2)
    )
    assert [folder[-7:] for folder in old_folders if folder in new_folders] == [
        "2023-01",
        "2023-04",
    ]


def test_date_order_is_inferred_per_delivery(spark, warehouse):
    dates = [(3, "I-1", "1/2/2023"), (4, "I-1", "2/1/2023"), (4, "I-2", "13/1/2023")]
    dates += [
        (4, "I-3", "14/1/2023"),
        (4, "I-4", "1/15/2023"),
        (4, "I-5", "2023-03-04"),
    ]
    rows = [
        {"delivered_at": utc_timestamp(m), "invoice_id": invoice, "txn_date": day}
        for m, invoice, day in dates
    ]
    step = partial(
        loads.load_deliveries_in_either_date_order, settings=LoadSettings(quality=None)
    )
    release = replay_feed(make_df(spark, FEED, *rows), warehouse, step, waves=1)
    date_orders = collect_sorted_rows(
        release.read(loads.DELIVERY_DATE_ORDERS), "delivered_at", "date_order"
    )
    assert date_orders == [
        (utc_timestamp(3), "month_first"),
        (utc_timestamp(4), "day_first"),
    ]
    assert collect_sorted_rows(release.read(FACTS.name), "invoice_id", "txn_date") == [
        ("I-1", date(2023, 1, 2)),
        ("I-2", date(2023, 1, 13)),
        ("I-3", date(2023, 1, 14)),
        ("I-5", date(2023, 3, 4)),
    ]


def test_raw_history_ingests_files_skipped_by_stream_source(spark, warehouse, caplog):
    valid_paths = [
        "_b/sales.csv",
        "_c=1/sales.csv",
        "a/.copy.csv",
        "a/sales 10:30.csv",
        "a/sales.csv",
    ]
    contents = {
        **dict.fromkeys(valid_paths, HEADER + "\nI-1"),
        "a/empty.csv": "",
        "a/bad.csv": "City",
    }
    archive = [
        {"file_path": path, "file_text": text} for path, text in contents.items()
    ]
    release = replay_landing(make_df(spark, LANDING_ARCHIVE, *archive), warehouse)
    assert collect_sorted_rows(release.read(RAW_HISTORY.name), "file_path") == [
        (path,) for path in valid_paths
    ]
    assert caplog.text.count("a/empty.csv: no header") == 1
    assert caplog.text.count("a/bad.csv: missing columns") == 1


def crash_and_restart_stream(
    spark, warehouse, input_dir, step, published_first: bool, note_key: str
) -> Release:
    """Crash a stream at the first release whose notes contain `note_key`, then restart it."""
    original_publish = Release.publish

    def failing_publish(release, **notes):
        if note_key not in notes:
            return original_publish(release, **notes)
        if published_first:
            original_publish(release, **notes)
        raise ConnectionError("planned crash")

    def run_stream():
        runner.start(
            "test", runner.read_feed_stream(spark, input_dir), warehouse, step
        ).awaitTermination()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Release, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="planned crash"):
            run_stream()
    run_stream()
    return warehouse.latest()


@pytest.mark.parametrize("published_first", [False, True])
def test_records_are_counted_exactly_once_after_publish_crash(
    spark, warehouse, tmp_path, published_first
):
    input_dir = str(tmp_path / "inbox")
    make_df(
        spark, FEED, {"invoice_id": "I-1"}, {"invoice_id": "I-1"}, {}
    ).write.parquet(input_dir)
    step = monitors.count_quality_problems
    release = crash_and_restart_stream(
        spark, warehouse, input_dir, step, published_first, "stream:test"
    )
    counts = release.read(monitors.DELIVERY_QUALITY)
    assert collect_sorted_rows(counts, "record_count", "seen_before", "status") == [
        (3, 1, "ok")
    ]


def test_load_resumes_after_crash_between_deliveries(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 1)
    input_dir = str(tmp_path / "inbox")
    make_df(
        spark, FEED, {}, {"delivered_at": utc_timestamp(4), "city": "Southport"}
    ).write.parquet(input_dir)
    step = partial(loads.load_deliveries, settings=LoadSettings(quality=None))
    release = crash_and_restart_stream(
        spark, warehouse, input_dir, step, True, LOAD_WATERMARK
    )
    assert len(release.tables[FACTS.name].folders) == 1 and is_indexed(release)
    assert collect_sorted_rows(release.read(FACTS.name), "sales_key", "branch_key") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(
        release.read(BRANCHES.name), "branch_key", "city", "is_current"
    ) == [
        (1, "Northport", 0),
        (2, "Southport", 1),
    ]


def test_refunds_can_drop_product_line_from_leaderboard(spark, warehouse):
    feed = make_df(
        spark,
        FEED,
        {"product_line": "Toys", "total": "50"},
        {"product_line": "Food", "total": "20"},
        {"product_line": "Toys", "total": "-45", "delivered_at": utc_timestamp(4)},
    )
    replay_feed(feed, warehouse, partial(totals.update_leaderboard, places=1))
    leaderboards = [
        collect_sorted_rows(warehouse.release(number).read(totals.LEADERBOARD))
        for number in (1, 2)
    ]
    assert leaderboards == [[("A", "Toys", 50, 1)], [("A", "Food", 20, 1)]]
