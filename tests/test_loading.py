"""Tests for multi-batch loading and warehouse maintenance."""

import logging
import os

import pytest

from tests.builders import HEADER, utc_timestamp, make_csv_line, make_df, write_files
from tests.comparing import collect_sorted_rows
from tillhouse.operators.batches import prepare_feed_batches, prepare_bronze_batch
from tillhouse.plans.loading import drills, maintenance, steps
from tillhouse.plans.loading.from_landing import load_landing
from tillhouse.plans.loading.loader import LoadSettings, load_batches
from tillhouse.plans.quality.suite import validate
from tillhouse.schema import (
    BRANCHES,
    BRONZE,
    FACTS,
    FEED,
    PRODUCT_LINES,
    SILVER_TABLES,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.tables import import_tables
from tillhouse.sources.warehouse import Warehouse

NO_QUALITY_CHECKS = LoadSettings(quality=None)

# I-2 cannot load until branch B has a city, April is invalid, and A changes city and then reverts.
DELIVERIES = [
    {"delivered_at": utc_timestamp(3), "invoice_id": "I-1"},
    {
        "delivered_at": utc_timestamp(3),
        "invoice_id": "I-2",
        "branch": "B",
        "city": None,
    },
    {
        "delivered_at": utc_timestamp(4),
        "invoice_id": "I-3",
        "product_line": "Never",
        "quantity": "0.5",
    },
    {"delivered_at": utc_timestamp(5), "invoice_id": "I-1", "city": "Southport"},
    {
        "delivered_at": utc_timestamp(5),
        "invoice_id": "I-2",
        "branch": "B",
        "city": "Eastvale",
    },
    {
        "delivered_at": utc_timestamp(6),
        "invoice_id": "I-4",
        "product_line": "Toys",
        "total": "-1",
    },
]


def make_batches(spark, *records):
    return prepare_feed_batches(make_df(spark, FEED, *records))


def read_silver_tables(release):
    return [collect_sorted_rows(release.read(table.name)) for table in SILVER_TABLES]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    return warehouse, load_batches(warehouse, make_batches(spark, *DELIVERIES))


def test_reports_outcome_for_every_batch(loaded):
    assert [
        (outcome.batch_at, outcome.status, outcome.reason, outcome.missing_dimension)
        for outcome in loaded[1]
    ] == [
        (utc_timestamp(3), "loaded", "", 1),
        (utc_timestamp(4), "refused", "1 fractional quantities", 0),
        (utc_timestamp(5), "loaded", "", 0),
        (utc_timestamp(6), "loaded", "", 0),
    ]


def test_release_includes_its_batch_and_excludes_later_batches(loaded):
    warehouse, outcomes = loaded
    may_release = warehouse.release(outcomes[2].release)
    assert (
        collect_sorted_rows(may_release.read(BRONZE.name), "extracted_at")
        == [(utc_timestamp(5),)] * 2
    )
    assert collect_sorted_rows(may_release.read(PRODUCT_LINES.name)) == [
        (1, "Food", utc_timestamp(3))
    ]
    assert collect_sorted_rows(
        may_release.read(BRANCHES.name), "city", "valid_from", "valid_to", "is_current"
    ) == [
        ("Eastvale", utc_timestamp(5), None, 1),
        ("Northport", utc_timestamp(3), utc_timestamp(5), 0),
        ("Southport", utc_timestamp(5), None, 1),
    ]
    assert collect_sorted_rows(
        may_release.read(FACTS.name), "sales_key", "invoice_id", "loaded_at"
    ) == [
        (1, "I-1", utc_timestamp(3)),
        (2, "I-2", utc_timestamp(5)),
    ]


def test_bulk_validation_matches_per_release_validation(spark, loaded):
    warehouse, outcomes = loaded
    loaded_outcomes = [outcome for outcome in outcomes if outcome.status == "loaded"]
    assert [outcome.validation.passed for outcome in loaded_outcomes] == [
        True,
        True,
        False,
    ]
    for outcome in loaded_outcomes:
        release = warehouse.release(outcome.release)
        tables = {table.name: release.read(table.name) for table in WAREHOUSE_TABLES}
        assert outcome.validation == validate(spark, tables)


def test_sequential_reload_after_rollback_produces_same_tables(
    spark, loaded, monkeypatch
):
    monkeypatch.setattr("tillhouse.plans.loading.loader.BATCHES_PER_PASS", 1)
    warehouse, outcomes = loaded
    first_snapshot, final_snapshot = (
        read_silver_tables(warehouse.release(outcomes[i].release)) for i in (0, -1)
    )
    maintenance.roll_back(warehouse, utc_timestamp(5))
    assert (
        read_silver_tables(maintenance.roll_back(warehouse, utc_timestamp(5)))
        == first_snapshot
    )

    reload_outcomes = load_batches(
        warehouse, make_batches(spark, *DELIVERIES), NO_QUALITY_CHECKS
    )
    assert [outcome.status for outcome in reload_outcomes] == [
        "skipped",
        "refused",
        "loaded",
        "loaded",
    ]
    assert read_silver_tables(warehouse.latest()) == final_snapshot


def test_invalid_batches_are_rejected_before_any_write(spark, warehouse, caplog):
    invalid_records = [
        {"delivered_at": utc_timestamp(3), "invoice_id": "I-1", "total": "21"},
        {
            "delivered_at": utc_timestamp(3),
            "invoice_id": "I-1",
            "total": "21.0",
            "rating": "1",
        },
        {"delivered_at": utc_timestamp(4), "city": "Northport"},
        {"delivered_at": utc_timestamp(4), "city": "Northport "},
    ]
    load_batches(warehouse, make_batches(spark, *invalid_records))
    assert warehouse.root.glob("*") == ["_releases"]
    assert "refused: 1 repeated hashes" in caplog.text
    assert "refused: 1 conflicting branches" in caplog.text


def test_uncommitted_facts_from_failed_load_are_not_visible(spark, warehouse):
    import_tables(warehouse, {BRONZE.name: make_df(spark, BRONZE, *[{}] * 20)})
    drills.attempt_load(warehouse, drills.FailDuringFactWrite)
    (orphaned_folder,) = [
        folder for folder in warehouse.unused_folders() if FACTS.name in folder
    ]
    assert 0 < spark.read.parquet(orphaned_folder).count() < 20
    assert read_silver_tables(warehouse.latest()) == [[], [], []]


def test_pick_all_loads_every_readable_landing_file(spark, warehouse, tmp_path, caplog):
    files = {
        "a/one.csv": f"{HEADER}\n{make_csv_line('I-1')}",
        "a/two.csv": f"{HEADER}\n{make_csv_line('I-2', txn_date='5.1.2023')}",
        "b/bad.csv": "Invoice ID\nI-3",
    }
    landing = write_files(tmp_path / "landing", files)
    options = {
        "pick": "all",
        "date_formats": ["d.M.yyyy"],
        "settings": NO_QUALITY_CHECKS,
    }
    load_landing(spark, landing, warehouse.root.uri, **options)
    assert collect_sorted_rows(warehouse.latest().read(FACTS.name), "invoice_id") == [
        ("I-1",),
        ("I-2",),
    ]
    files = warehouse.latest().read("loaded_files")
    assert collect_sorted_rows(files.filter("reason IS NOT NULL"), "file_path") == [
        ("b/bad.csv",)
    ]
    assert "b/bad.csv is unreadable: missing columns branch,city" in caplog.text


def test_file_loads_once_regardless_of_mtime_and_reloads_after_rollback(
    spark, warehouse, tmp_path
):
    def write_and_load(files, month):
        landing = write_files(tmp_path / "landing", files)
        for name in files:
            os.utime(f"{landing}/{name}", (1e9 - month, 1e9 - month))
        options = {"batch_at": utc_timestamp(month), "settings": NO_QUALITY_CHECKS}
        outcomes = load_landing(spark, landing, warehouse.root.uri, **options)
        return [outcome.record_count for outcome in outcomes]

    assert write_and_load({"a/sales.csv": f"{HEADER}\n{make_csv_line('I-1')}"}, 3) == [
        1
    ]
    assert write_and_load({"a/preview.csv": f"{HEADER}\nI-0"}, 4) == []
    assert write_and_load({"b/sales.csv": f"{HEADER}\n{make_csv_line('I-2')}"}, 5) == [
        1
    ]
    maintenance.roll_back(warehouse, utc_timestamp(5))
    assert write_and_load({}, 6) == [1]
    facts_df = warehouse.latest().read(FACTS.name)
    assert collect_sorted_rows(facts_df, "invoice_id", "loaded_at") == [
        ("I-1", utc_timestamp(3)),
        ("I-2", utc_timestamp(6)),
    ]


def test_rejected_export_does_not_block_others_and_is_retried_only_when_modified(
    spark, warehouse, tmp_path
):
    def write_and_load(**lines_by_export):
        files = {
            f"{name}/sales.csv": f"{HEADER}\n{line}"
            for name, line in lines_by_export.items()
        }
        landing = write_files(tmp_path / "landing", files)
        for name in files:
            os.utime(f"{landing}/{name}", (1e9, 1e9))
        outcomes = load_landing(
            spark, landing, warehouse.root.uri, settings=NO_QUALITY_CHECKS
        )
        return [outcome.status for outcome in outcomes]

    assert write_and_load(
        a=make_csv_line("I-1", quantity=0.5), b=make_csv_line("I-2")
    ) == ["refused", "loaded"]
    assert collect_sorted_rows(
        warehouse.latest().read("loaded_files"), "file_path", "reason"
    ) == [
        ("a/sales.csv", "batch refused: 1 fractional quantities"),
        ("b/sales.csv", None),
    ]
    # Size and mtime are unchanged, so the new sales would appear only if the files were reread.
    assert (
        write_and_load(a=make_csv_line("I-8", quantity=1.0), b=make_csv_line("I-9"))
        == []
    )
    assert write_and_load(a=make_csv_line("I-1", quantity=1)) == ["loaded"]
    assert collect_sorted_rows(warehouse.latest().read(FACTS.name), "invoice_id") == [
        ("I-1",),
        ("I-2",),
    ]


def test_late_arriving_batch_loads_once_without_reverting_branches(spark, warehouse):
    relocated_branch_df = make_df(
        spark, BRANCHES, {"valid_from": utc_timestamp(6), "city": "Southport"}
    )
    maintenance.bootstrap_warehouse(
        warehouse,
        make_df(spark, PRODUCT_LINES),
        relocated_branch_df,
        make_df(spark, FACTS),
    )
    late_batches_df = make_batches(
        spark,
        {},
        {"branch": "B"},
        {"branch": "B", "city": "X", "delivered_at": utc_timestamp(4)},
    )
    outcomes = load_batches(warehouse, late_batches_df, NO_QUALITY_CHECKS)
    assert [(outcome.status, outcome.late) for outcome in outcomes] == [
        ("loaded", True)
    ] * 2
    release = warehouse.latest()
    assert collect_sorted_rows(
        release.read(BRANCHES.name), "branch_key", "city", "valid_from", "valid_to"
    ) == [
        (1, "Southport", utc_timestamp(6), None),
        (2, "Northport", utc_timestamp(3), None),
    ]
    assert collect_sorted_rows(
        release.read(FACTS.name), "invoice_id", "branch_key", "loaded_at"
    ) == [
        ("I-1", 1, utc_timestamp(3)),
        ("I-2", 2, utc_timestamp(3)),
        ("I-3", 2, utc_timestamp(4)),
    ]
    assert {outcome.status for outcome in load_batches(warehouse, late_batches_df)} == {
        "skipped"
    }
    assert warehouse.latest() == release
    assert maintenance.roll_back(warehouse, utc_timestamp(6)).read(FACTS.name).isEmpty()


def test_load_steps_are_idempotent_and_log_skipped_records(spark, warehouse, caplog):
    def run_steps():
        steps.refresh_bronze(warehouse, batch_df)
        product_lines_df = steps.insert_product_lines(warehouse, batch_df).read(
            PRODUCT_LINES.name
        )
        branches_df = steps.upsert_branches(warehouse, batch_df).read(BRANCHES.name)
        release = steps.append_facts(warehouse, batch_df, product_lines_df, branches_df)
        return [
            collect_sorted_rows(release.read(table.name)) for table in WAREHOUSE_TABLES
        ]

    caplog.set_level(logging.INFO, "tillhouse")
    import_tables(
        warehouse,
        {t.name: make_df(spark, t, {t.columns[0]: 40}) for t in SILVER_TABLES},
    )
    sale_without_city = {"branch": "B", "city": None}
    sales = [
        {"product_line": "Toys", "city": "X"},
        sale_without_city,
        {**sale_without_city, "txn_date": None},
    ]
    batch_df = make_batches(spark, *sales)
    first_snapshot = run_steps()
    assert [[row[0] for row in table] for table in first_snapshot[1:]] == [[40, 41]] * 3
    assert run_steps() == first_snapshot
    assert caplog.text.count("1 dated records skipped for a missing dimension") == 2


def test_misspelled_product_lines_merge_into_best_selling_variant(
    spark, warehouse, caplog
):
    names = enumerate(["Toys", " TOYS", "Tons", "Food"], 1)
    product_lines = [
        {"product_line_key": key, "product_line_name": name} for key, name in names
    ]
    facts_df = make_df(
        spark, FACTS, *({"product_line_key": key} for key in (1, 3, 3, 4, 9))
    )
    tables = {
        PRODUCT_LINES.name: make_df(spark, PRODUCT_LINES, *product_lines),
        FACTS.name: facts_df,
    }
    import_tables(warehouse, tables)
    for _ in range(2):
        release = maintenance.merge_product_lines(warehouse)
        assert collect_sorted_rows(
            release.read(PRODUCT_LINES.name), "product_line_key"
        ) == [(3,), (4,)]
        keys = collect_sorted_rows(
            release.read(FACTS.name), "sales_key", "product_line_key"
        )
        assert keys == list(enumerate([3, 3, 3, 4, 9], 1))
    assert sorted(caplog.messages) == [
        'Merged " TOYS" into "Tons"',
        'Merged "Toys" into "Tons"',
    ]


def test_change_beyond_four_decimals_is_applied_but_not_flagged_as_correction(
    spark, warehouse
):
    resent_df = make_batches(spark, {"rating": "7.00001"})
    existing_df = make_df(spark, FACTS, {"row_hash": resent_df.first().row_hash})
    import_tables(warehouse, {FACTS.name: existing_df})
    release = maintenance.merge_corrections(warehouse, resent_df)
    assert collect_sorted_rows(release.read(FACTS.name), "rating") == [(7.00001,)]
    assert collect_sorted_rows(release.read(maintenance.CORRECTIONS), "corrected") == [
        (False,)
    ]


def test_conflicting_cities_leave_branch_dimension_unchanged(spark, warehouse):
    initial_release = import_tables(
        warehouse, {BRANCHES.name: make_df(spark, BRANCHES, {})}
    )
    batch_df = prepare_bronze_batch(
        make_df(spark, BRONZE, {"city": "X"}, {"city": "Y"}, {"branch": "New"})
    )
    assert steps.upsert_branches(warehouse, batch_df) == initial_release


def test_upsert_rejects_branch_versions_with_same_valid_from(spark, warehouse):
    existing_df = make_df(spark, BRANCHES, {"valid_from": utc_timestamp(3)})
    initial_release = import_tables(warehouse, {BRANCHES.name: existing_df})
    with pytest.raises(Exception, match="same time"):
        steps.upsert_branches(
            warehouse,
            make_batches(spark, {"delivered_at": utc_timestamp(3), "city": "X"}),
        )
    assert warehouse.latest() == initial_release


def test_rebuild_branches_raises_when_facts_exist(spark, warehouse):
    import_tables(warehouse, {FACTS.name: make_df(spark, FACTS, {})})
    with pytest.raises(ValueError, match="keys"):
        steps.rebuild_branches(warehouse, make_batches(spark, {}), "record_id")


@pytest.mark.usefixtures("as_if_large")
class TestFactsStoredByMonth:
    JANUARY = {"invoice_id": "I-1", "txn_date": "1/5/2023"}
    FEBRUARY = {"invoice_id": "I-2", "txn_date": "2/5/2023"}

    def test_late_sales_corrections_and_compaction_affect_only_their_partition(
        self, spark, warehouse
    ):
        def get_partition_folders(month):
            return warehouse.latest().tables[FACTS.name].touching([month]).folders

        load_batches(
            warehouse,
            make_batches(spark, self.JANUARY, self.FEBRUARY),
            NO_QUALITY_CHECKS,
        )
        february_folders = get_partition_folders("2023-02")

        resent_record = {
            **self.JANUARY,
            "delivered_at": utc_timestamp(4),
            "rating": "2",
        }
        later_batch_df = make_batches(
            spark, resent_record, {**resent_record, "invoice_id": "I-3"}
        )
        load_batches(warehouse, later_batch_df, NO_QUALITY_CHECKS)
        january_df = maintenance.read_month(warehouse, "2023-01")
        assert collect_sorted_rows(january_df, "invoice_id", "rating") == [
            ("I-1", 7),
            ("I-3", 2),
        ]
        assert all("month=2023-01" in path for path in january_df.inputFiles())

        maintenance.merge_corrections(warehouse, later_batch_df)
        corrections_df = maintenance.merge_corrections(warehouse, later_batch_df).read(
            maintenance.CORRECTIONS
        )
        assert [
            (row.before.rating, row.after.rating) for row in corrections_df.collect()
        ] == [(7, 2)]

        assert len(get_partition_folders("2023-01")) == 2
        facts_df = maintenance.compact_facts(warehouse).read(FACTS.name)
        assert len(get_partition_folders("2023-01")) == 1
        assert get_partition_folders("2023-02") == february_folders
        assert collect_sorted_rows(facts_df, "invoice_id", "rating") == [
            ("I-1", 2),
            ("I-2", 7),
            ("I-3", 2),
        ]
