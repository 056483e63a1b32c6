import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tillhouse.functions import cells, to_sql_literals
from tillhouse.functions.amounts import amount_count, exact_sum, rounded_ratio
from tillhouse.plans.quality import audits, migration
from tillhouse.schema import BRANCHES, FACTS, MIGRATED_FACTS, PRODUCT_LINES


def test_sums_are_exact_to_four_decimals_and_skip_non_finite_values(spark):
    rng = random.Random(2)
    amounts = [0.00005, -1.00005, 2.67495, 0.1, 1e15, 123456789012.34567]
    amounts += [round(rng.uniform(-1e4, 1e4), rng.randint(0, 6)) for _ in range(2000)]
    table = pa.table({"amount": [*amounts, None, math.nan, math.inf, -math.inf]})
    amounts_df = spark.createDataFrame(table).repartition(5)
    expected = sum(
        Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for amount in amounts
    )
    actual = amounts_df.selectExpr(exact_sum("amount"), amount_count("amount")).first()
    assert tuple(actual) == ((0, expected), len(amounts))


def test_audit_reports_amounts_that_overflow_decimal(spark):
    facts_df = make_df(
        spark, FACTS, {"unit_price": 1e17, "quantity": 10**18}, {"total": 1e28}, {}
    )
    assert collect_sorted_rows(
        audits.find_inconsistent_amounts(facts_df).drop("txn_date")
    ) == [
        (1, -1e35, 0, 0),
        (2, 0, 0, 1e28),
    ]


def test_deduplicate_treats_null_and_non_finite_values_as_equal(spark):
    duplicates = [{"sales_key": 1, "row_hash": "h", "invoice_id": "I"}] * 3
    ratings = [None, math.nan, math.inf]
    facts_df = make_df(
        spark,
        MIGRATED_FACTS,
        *({**row, "rating": rating} for row, rating in zip(duplicates, ratings)),
    )
    assert collect_sorted_rows(
        migration.deduplicate(facts_df)[1], "copies", "distinct_rows"
    ) == [(3, 1)]


def test_whole_number_accepts_only_exact_integers(spark):
    expected = {
        "7.00000000000000000001": None,
        "0.99999999999999999999": None,
        "0.9999999999999999999": None,
        "70000000000000000000000001e-25": None,
        "7.000000000000000000000000": 7,
        "0.0000000000000000000000070e24": 7,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
    }
    raw_df = spark.sql(f"SELECT explode(array({to_sql_literals(*expected)})) AS cell")
    assert (
        dict(raw_df.selectExpr("cell", cells.whole_number("cell")).collect())
        == expected
    )


def test_ratios_are_rounded_once_and_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [
        (49996, 10**7),
        (1, 200),
        (-1, 200),
        (1, -200),
        (201, 200),
        (10**18 + 5, 1000),
    ]
    pairs += [
        (rng.randint(-999, 999), rng.choice([-8, 3, 7, 40, 400])) for _ in range(300)
    ]
    pairs_df = spark.createDataFrame(
        pa.table(list(zip(*pairs, (1, 0))), names=["a", "b"])
    )

    def compute_expected_ratio(a, b):
        cents = math.floor(abs(Fraction(a, b)) * 100 + Fraction(1, 2))
        return math.copysign(cents / 100, a * b)

    actual = [row[0] for row in pairs_df.selectExpr(rounded_ratio("a", "b")).collect()]
    assert actual == [compute_expected_ratio(a, b) for a, b in pairs] + [None]


def test_sql_string_literals_round_trip(spark):
    texts = ["it's", "back\\slash\\", "\\'", "two\nlines"]
    assert list(spark.sql(f"SELECT {to_sql_literals(*texts)}").first()) == texts
