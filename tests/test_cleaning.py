import hashlib
import random
from datetime import date
from decimal import Decimal

from tests.builders import make_df
from tillhouse.functions.cells import MISSING_MARKERS
from tillhouse.operators.cleaning import clean_records
from tillhouse.schema import FEED, RECORD_COLUMNS


def clean_cells(spark, column, cells, **options) -> dict:
    cleaned_df = clean_records(
        make_df(spark, FEED, *({column: cell} for cell in cells)), **options
    )
    return dict(zip(cells, sorted(cleaned_df.collect(), key=lambda row: row.record_id)))


def test_missing_markers_are_null_in_every_column(spark):
    raw_df = make_df(
        spark,
        FEED,
        *(dict.fromkeys(RECORD_COLUMNS, marker) for marker in MISSING_MARKERS),
    )
    assert {
        tuple(row) for row in clean_records(raw_df).select(RECORD_COLUMNS).collect()
    } == {(None,) * 17}


def test_non_marker_text_is_preserved(spark):
    texts = [" NA", "na", "none", " ", "Café", "a\nb"]
    assert [row.city for row in clean_cells(spark, "city", texts).values()] == texts


def test_parses_valid_numbers_and_nulls_invalid_ones(spark):
    valid = {"+2": 2.0, ".5": 0.5, "5.": 5.0, " 4.79e+1 ": 47.9, "-0012": -12.0}
    invalid = [
        "12d",
        "3.5f",
        "1,250.00",
        "0x1p3",
        "1e999",
        "Infinity",
        "1\n",
        "\t1",
        "٣",
        ".",
        "1e",
    ]
    rows = clean_cells(spark, "cogs", [*valid, *invalid])
    assert {cell: row.cogs for cell, row in rows.items()} == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_classifies_quantities_as_integer_fractional_or_invalid(spark):
    integers = {"7": 7, "7.0": 7, " 0.7e1": 7, "-0.0": 0, "0e99": 0, "1200e-2": 12}
    integers |= {
        str(boundary): boundary for boundary in (2**63 - 1, -(2**63), 2**53 + 1)
    }
    fractional = ["7.5", "1e-999999999", "7.000000000000000001", str(2**63), "1e300"]
    invalid = ["two", "1e999", "nan"]
    rows = clean_cells(spark, "quantity", [*integers, *fractional, *invalid])
    assert {
        cell: row.quantity for cell, row in rows.items() if row.quantity is not None
    } == integers
    assert [cell for cell, row in rows.items() if row.fractional_quantity] == fractional


def test_parses_valid_dates_and_nulls_invalid_ones(spark):
    valid = dict.fromkeys(["1/5/2019", "01/05/2019", "2019-01-05"], date(2019, 1, 5))
    invalid = [
        "2/30/2019",
        "1/5/19",
        "2019-1-5",
        "2019",
        " 1/5/2019",
        "2019-01-05\n",
        "1/1/0000",
    ]
    rows = clean_cells(spark, "txn_date", [*valid, *invalid])
    assert {cell: row.txn_date for cell, row in rows.items()} == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_custom_date_formats_take_precedence(spark):
    cells = ["5/1/2019", "5.1.2019", "2019-01-05", "5.1.19"]
    rows = clean_cells(spark, "txn_date", cells, date_formats=["d/M/yyyy", "d.M.yyyy"])
    assert [row.txn_date for row in rows.values()] == [date(2019, 1, 5)] * 3 + [None]


def test_row_hashes_match_golden_values(spark):
    columns = ["invoice_id", "branch", "product_line", "txn_date", "txn_time", "total"]
    sales = [
        ["I-1", "A", "Food", "1/5/2019", "13:08", "210"],
        ["I-6", "B", "Food", "2019-02-09", "12:00", ""],
        ["I-7", "B", "Home", "not-a-date", "12:30", "+1.050e1"],
    ]
    cleaned_df = clean_records(
        make_df(spark, FEED, *(dict(zip(columns, sale)) for sale in sales))
    )
    assert [row.row_hash for row in cleaned_df.collect()] == [
        "c5f92cb33d335d5a17a4089210f83858b663cdc3ba1eff5a9332ac1d8f062442",
        "18cd2780e6ffdbb460c1bc37097a00347a702b6e800f30d481722f7bf9c4d7bd",
        "bba9d9f30d28f3ec14f83d5fc1d780b9c4e5c7a17d1b393c4f18c171c98dcb63",
    ]


def test_totals_of_any_magnitude_are_hashed_as_shortest_plain_decimal(spark):
    rng = random.Random(1)
    totals = [
        0.0,
        -0.0,
        5e-4,
        1e-3,
        1e7,
        -40215733.5,
        2e23,
        1e23,
        5e-324,
        1.7976931348623157e308,
    ]
    totals += [rng.uniform(-1, 1) * 10 ** rng.randint(-20, 25) for _ in range(300)]
    for cell, row in clean_cells(
        spark, "total", [repr(total) for total in totals]
    ).items():
        decimal_str = format(Decimal(cell), "f")
        hash_input = f"{row.invoice_id}|A|Food|2023-01-05|13:08|{decimal_str if '.' in decimal_str else decimal_str + '.0'}"
        assert row.row_hash == hashlib.sha256(hash_input.encode()).hexdigest(), cell
