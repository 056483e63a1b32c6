"""Tests for publishing reports, exports and gold tables."""

import csv
from datetime import date
from pathlib import Path

from tests.builders import utc_timestamp, make_df
from tests.comparing import collect_sorted_rows
from tillhouse.plans.analysis import branches
from tillhouse.plans.loading.maintenance import roll_back
from tillhouse.plans.reports import gold, pack
from tillhouse.schema import BRANCHES, FACTS, PRODUCT_LINES
from tillhouse.sources.tables import import_tables, read_tables


def read_export(release, name) -> list[dict]:
    """Read an export's CSV files in filename order, as a downstream consumer would."""
    (folder,) = release.tables[name].folders
    rows = []
    for path in sorted(
        Path((release.warehouse.root / folder).removeprefix("file:")).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_report_pack_overwrites_previous_and_preserves_export_text_and_order(
    spark, warehouse
):
    def publish(*facts):
        rows_by_table = {FACTS: facts, BRANCHES: [{}], PRODUCT_LINES: [{}]}
        tables = {
            table.name: make_df(spark, table, *rows)
            for table, rows in rows_by_table.items()
        }
        return pack.publish_report_pack(warehouse, tables)

    publish({"payment": "Old"})
    payments = {' é,"b"\r\nc\\ ': 5.0, "Zero": 0.0, "Nothing": None}
    release = publish(
        *({"payment": name, "total": total} for name, total in payments.items())
    )
    rows = read_export(release, pack.export_name("sales_by_payment"))
    assert [row["payment_method"] for row in rows] == list(payments)
    assert [row["total_sales"] for row in rows] == ["5.0", "0.0", ""]
    assert (
        dict(collect_sorted_rows(release.read(pack.table_name("sales_by_payment"))))
        == payments
    )


def test_ledger_export_is_sorted_across_files(spark, configure, warehouse, sample_dir):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    tables = read_tables(spark, sample_dir, FACTS, BRANCHES)
    rows = read_export(
        branches.publish_sales_ledger(warehouse, *tables), branches.SALES_LEDGER_EXPORT
    )
    sort_keys = [(row["branch_code"], int(row["line_number"])) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert len(sort_keys) == tables[0].join(tables[1], "branch_key").count()


def test_refresh_rewrites_only_affected_months_and_is_idempotent(spark, warehouse):
    def refresh(*facts):
        dimensions = make_df(spark, BRANCHES, {}), make_df(spark, PRODUCT_LINES, {})
        return gold.refresh_monthly_revenue(
            warehouse, make_df(spark, FACTS, *facts), *dimensions
        )

    existing_facts = [{"txn_date": date(2023, 1, 5)}, {"txn_date": date(2023, 2, 5)}]
    late_fact = {
        "txn_date": date(2023, 1, 9),
        "loaded_at": utc_timestamp(6),
        "total": 1.0,
    }
    first_release = refresh(*existing_facts)
    second_release = refresh(*existing_facts, late_fact)
    assert refresh(*existing_facts, late_fact) == second_release
    february_partitions = [
        release.tables[gold.MONTHLY_REVENUE].touching(["2023-02"])
        for release in (first_release, second_release)
    ]
    assert february_partitions[0] == february_partitions[1]
    assert collect_sorted_rows(
        second_release.read(gold.MONTHLY_REVENUE), "year_month", "revenue"
    ) == [
        ("2023-01", 22),
        ("2023-02", 21),
    ]


def test_refresh_after_rollback_revises_only_affected_months(spark, warehouse):
    def refresh():
        tables = read_tables(spark, warehouse.root.uri, *rows_by_table)
        return gold.refresh_monthly_revenue(warehouse, *tables).tables[
            gold.MONTHLY_REVENUE
        ]

    loads = [
        (1, utc_timestamp(2)),
        (2, utc_timestamp(2)),
        (2, utc_timestamp(6)),
        (3, utc_timestamp(6)),
    ]
    facts = [
        {"txn_date": date(2023, month, 5), "loaded_at": loaded_at}
        for month, loaded_at in loads
    ]
    rows_by_table = {FACTS: facts, BRANCHES: [{}], PRODUCT_LINES: [{}]}
    tables = {
        table.name: make_df(spark, table, *rows)
        for table, rows in rows_by_table.items()
    }
    import_tables(warehouse, tables, by_month=True)
    before = refresh()
    assert collect_sorted_rows(warehouse.read(before), "transaction_count") == [
        (1,),
        (1,),
        (2,),
    ]
    rollback_release = roll_back(warehouse, utc_timestamp(6))
    after = refresh()
    assert collect_sorted_rows(
        warehouse.read(after), "year_month", "transaction_count", "revised_in"
    ) == [
        ("2023-01", 1, 0),
        ("2023-02", 1, rollback_release.number + 1),
    ]
    assert (
        after.touching(["2023-01"]) == before.touching(["2023-01"])
        and refresh() == after
    )
