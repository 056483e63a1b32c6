"""End-to-end tests from CSV files to the nine reports, using two small synthetic deliveries.

Expected results are calculated by hand.
"""

from datetime import date

import pytest

from tests.builders import HEADER, utc_timestamp, write_files
from tests.comparing import collect_sorted_rows
from tillhouse.plans.loading.from_landing import load_landing
from tillhouse.plans.reports import standard
from tillhouse.schema import BRANCHES, FACTS, SILVER_TABLES
from tillhouse.sources.warehouse import Warehouse

FIRST_EXPORT = f"""{HEADER}
I-1,A,Northport,Member,Female,Food,20,10,10.0,210.0,1/5/2019,13:08,Cash,200,4.7619,10.0,9.0
I-1,A,Northport,Member,Female,Home,50,2,5.0,105.0,1/5/2019,13:08,Cash,100,4.7619,5.0,7.0
I-2,A,Northport,Normal,Male,Sports,25,4,5.0,105.0,1/20/2019,10:29,Ewallet,100,4.7619,5.0,
I-3,A,Northport,Normal,Male,Toys,10,4,2.0,42.0,3/2/2019,18:30,Ewallet,40,4.7619,2.0,6.0
I-4,A,Northport,,Female,Books,20,1,1.0,21.0,3/2/2019,19:00,,20,4.7619,1.0,8.0
I-5,B,Eastvale,Member,Male,Food,30,2,3.0,63.0,1/7/2019,11:15,Credit card,60,4.7619,3.0,5.0
I-6,B,Eastvale,Normal,Female,Food,10,1,0.5,,2/9/2019,12:00,Cash,10,4.7619,0.5,4.0
I-7,B,Eastvale,Normal,Male,Home,10,1,0.5,10.5,not-a-date,12:30,Cash,10,4.7619,0.5,7.0
I-8,C,,Member,Male,Home,10,1,0.5,10.5,2/1/2019,14:00,Cash,10,4.7619,0.5,7.0
"""

# Branch A changes city, one sale is resent with a different rating, and "Total" uses its alias "Sales".
SECOND_EXPORT = f"""{HEADER.replace("Total", "Sales")}
I-1,A,Southport,Member,Female,Food,20,10,10.0,210.0,1/5/2019,13:08,Cash,200,4.7619,10.0,1.0
I-9,A,Southport,Member,Male,Garden,40,2,4.0,84.0,4/1/2019,09:00,Cash,80,4.7619,4.0,8.0
"""

REPORTS_AFTER_FIRST_EXPORT = {
    "rating_by_product_line": [
        ("Books", 8, 1),
        ("Home", 7, 1),
        ("Food", 6, 3),
        ("Toys", 6, 1),
        ("Sports", None, 1),
    ],
    "customer_type_spend": [
        ("Member", 3, 378, 126, 0.6923),
        ("Normal", 3, 147, 73.5, 0.2692),
        ("Unknown", 1, 21, 21, 0.0385),
    ],
    "kpi_dashboard": [(546, 78, 7, 3.43, 6.5)],
    "sales_per_branch": [("A", "Northport", 5, 4), ("B", "Eastvale", 2, 2)],
    "sales_by_payment": [
        ("Cash", 315),
        ("Ewallet", 147),
        ("Credit card", 63),
        ("Unknown", 21),
    ],
    "running_revenue_daily": [
        ("A", date(2019, 1, 5), 315, 315),
        ("A", date(2019, 1, 20), 105, 420),
        ("A", date(2019, 3, 2), 63, 483),
        ("B", date(2019, 1, 7), 63, 63),
        ("B", date(2019, 2, 9), None, 63),
    ],
    "monthly_branch_product": [
        ("2019-01", "A", "Northport", "Food", 210, 1, 210),
        ("2019-01", "A", "Northport", "Home", 105, 2, 315),
        ("2019-01", "A", "Northport", "Sports", 105, 2, 420),
        ("2019-01", "B", "Eastvale", "Food", 63, 1, 63),
        ("2019-02", "B", "Eastvale", "Food", None, 1, 63),
        ("2019-03", "A", "Northport", "Toys", 42, 1, 462),
        ("2019-03", "A", "Northport", "Books", 21, 2, 483),
    ],
    "month_over_month": [
        ("A", "2019-01", 420, None),
        ("A", "2019-03", 63, 420),
        ("B", "2019-01", 63, None),
        ("B", "2019-02", None, 63),
    ],
    "top_product_lines": [
        ("A", "Food", 210, 1, 43.48),
        ("A", "Home", 105, 2, 21.74),
        ("A", "Sports", 105, 2, 21.74),
        ("A", "Toys", 42, 3, 8.7),
        ("B", "Food", 63, 1, 100),
    ],
}


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    """Return (outcome, release) for the first delivery, the second, and a replay of the second.

    Deliveries are written in order to the same landing directory, without removing earlier ones.
    """
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse_root = str(tmp_path_factory.mktemp("warehouse"))

    def load_export(csv_text, batch_at):
        files = {"full/sales.csv": csv_text, "preview.csv": HEADER + "\nI-0,Z,Zed"}
        write_files(landing_dir / f"export-{batch_at:%m}", files)
        (outcome,) = load_landing(
            spark, str(landing_dir), warehouse_root, batch_at=batch_at
        )
        return outcome, Warehouse(spark, warehouse_root).latest()

    return [
        load_export(FIRST_EXPORT, utc_timestamp(1)),
        load_export(SECOND_EXPORT, utc_timestamp(2)),
        load_export(SECOND_EXPORT, utc_timestamp(3)),
    ]


def report(release, name, **options):
    tables = [release.read(table.name) for table in standard.REPORTS[name].reads]
    return [tuple(row) for row in getattr(standard, name)(*tables, **options).collect()]


def test_initial_load_skips_sale_with_invalid_date_and_branch_without_city(loads):
    outcome, _ = loads[0]
    assert (outcome.status, outcome.batch_at, outcome.missing_dimension) == (
        "loaded",
        utc_timestamp(1),
        1,
    )
    assert list(outcome.validation.row_counts.values()) == [9, 5, 2, 7]
    assert all(check.passed for check in outcome.validation.checks)


@pytest.mark.parametrize("name", standard.REPORTS)
def test_reports_return_expected_rows_in_order(loads, name):
    assert report(loads[0][1], name) == REPORTS_AFTER_FIRST_EXPORT[name]


def test_city_change_closes_current_scd2_version_and_opens_new_one(loads):
    outcome, release = loads[1]
    assert list(outcome.validation.row_counts.values()) == [2, 6, 3, 8]
    assert collect_sorted_rows(
        release.read(BRANCHES.name).drop("branch_key", "created_at")
    ) == [
        ("A", "Northport", utc_timestamp(1), utc_timestamp(2), 0),
        ("A", "Southport", utc_timestamp(2), None, 1),
        ("B", "Eastvale", utc_timestamp(1), None, 1),
    ]


def test_resent_sale_keeps_original_values_and_keys(loads):
    first_facts, second_facts = (
        collect_sorted_rows(release.read(FACTS.name)) for _, release in loads[:2]
    )
    assert second_facts[:7] == first_facts
    assert [fact[0] for fact in second_facts] == list(range(1, 9))


def test_reports_exclude_expired_branch_versions_unless_current_only_is_false(loads):
    _, release = loads[1]
    assert report(release, "top_product_lines") == [
        ("A", "Garden", 84, 1, 100),
        ("B", "Food", 63, 1, 100),
    ]
    assert ("A", "2019-04", 84, 63) in report(
        release, "month_over_month", current_only=False
    )


def test_reloading_delivery_is_idempotent_for_silver_tables(loads):
    for table in SILVER_TABLES:
        assert collect_sorted_rows(loads[2][1].read(table.name)) == collect_sorted_rows(
            loads[1][1].read(table.name)
        )
