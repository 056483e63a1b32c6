"""Tests that each data quality check detects its injected defect without false positives."""

import pytest

from tests.builders import make_df
from tillhouse.plans.quality import constraints
from tillhouse.plans.quality.suite import QualitySettings, ValidationError, validate
from tillhouse.schema import BRANCHES, BRONZE, FACTS, MIGRATED_FACTS, PRODUCT_LINES


def run(spark, settings=QualitySettings(), bronze=({},), branches=({},), facts=({},)):
    tables = {
        BRONZE.name: make_df(spark, BRONZE, *bronze),
        PRODUCT_LINES.name: make_df(spark, PRODUCT_LINES, {}),
        BRANCHES.name: make_df(spark, BRANCHES, *branches),
        FACTS.name: make_df(spark, MIGRATED_FACTS, *facts),
    }
    return validate(spark, tables, settings)


def get_failed_checks(validation):
    return {
        check.check_name: check.observed
        for check in validation.checks
        if not check.passed
    }


def test_boundary_values_pass(spark):
    facts = [
        {"cogs": 0.0},
        {"quantity": None},
        {"rating": 10.0},
        {"txn_date": "abcd-ef-gh"},
    ]
    validation = run(spark, facts=facts)
    assert get_failed_checks(validation) == {}
    validation.enforce()


def test_enforce_raises_one_error_listing_all_failed_checks(spark):
    invalid_facts = [
        {"row_hash": "twice"},
        {"row_hash": "twice"},
        {"loaded_at": None},
        {"product_line_key": 999},
        {"branch_key": 999},
        {"cogs": -1.0},
        {"quantity": 0},
        *({"txn_date": f"1/{day}/2019"} for day in range(1, 8)),
    ]
    validation = run(spark, facts=invalid_facts, branches=[{}, {"branch_key": 2}])
    assert get_failed_checks(validation) == {
        "duplicate_hashes": 1,
        "bad_dates": 7,
        "multiple_current": 1,
        "critical_nulls": 1,
        "orphan_product": 1,
        "orphan_branch": 1,
        "negative_money": 1,
        "nonpositive_quantity": 1,
    }
    with pytest.raises(ValidationError) as exc_info:
        validation.enforce()
    assert all(name in str(exc_info.value) for name in get_failed_checks(validation))
    assert str(exc_info.value).count("/2019") == 5


@pytest.mark.parametrize("strict", [False, True])
def test_warnings_fail_validation_only_in_strict_mode(spark, strict):
    settings = QualitySettings(fail_on_warnings=strict)
    validation = run(spark, settings, bronze=[{"city": None}], facts=[{"rating": 10.5}])
    assert get_failed_checks(validation) == {"rating_range": 1, "fact_coverage": None}
    assert validation.passed is not strict


@pytest.mark.parametrize(
    ("fact_count", "threshold", "passes"),
    [(97, 0.98, False), (98, 0.98, True), (100, 7.0, True)],
)
def test_coverage_check_uses_clamped_threshold(spark, fact_count, threshold, passes):
    validation = run(
        spark, QualitySettings(threshold), bronze=[{}] * 100, facts=[{}] * fact_count
    )
    assert validation.passed is passes


def test_missing_tables_are_reported_and_other_checks_still_run(spark):
    validation = validate(spark, {BRONZE.name: make_df(spark, BRONZE, {})})
    assert get_failed_checks(validation) == {
        "tables_missing": 3,
        "fact_rows": 0,
        "product_line_rows": 0,
        "fact_coverage": 0,
        "current_branches": 0,
    }
    with pytest.raises(ValidationError, match=FACTS.name):
        validation.enforce()


def test_only_tables_satisfying_constraints_are_published(spark, warehouse, caplog):
    product_lines = make_df(spark, PRODUCT_LINES, {}, {"product_line_key": 2})
    candidates = {
        BRONZE.name: (make_df(spark, BRONZE, {}, {}), constraints.BRONZE_CONSTRAINTS),
        PRODUCT_LINES.name: (product_lines, constraints.PRODUCT_LINE_CONSTRAINTS),
    }
    constraints.publish_valid_tables(warehouse, candidates, {})
    assert list(warehouse.latest().tables) == [BRONZE.name]
    assert "unique(product_line_name) in 2 rows" in caplog.text
