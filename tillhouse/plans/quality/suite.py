"""Validation suite that runs fifteen checks on the four warehouse tables for a pass/fail result."""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import alias_exprs, rules
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schema import (
    BRANCHES,
    BRONZE,
    FACT_TALLIES,
    FACTS,
    PRODUCT_LINES,
    WAREHOUSE_TABLES,
)
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release

logger = logging.getLogger(__name__)

BAD_DATE_SAMPLE_SIZE = 5

# A check passes when its observed value is zero, except for the coverage and non-empty checks.
SEVERITIES = {
    "tables_missing": "fatal",
    "bronze_rows": "fatal",
    "fact_rows": "fatal",
    "product_line_rows": "fatal",
    "duplicate_hashes": "fatal",
    "fact_coverage": "error",
    "bad_dates": "error",
    "current_branches": "error",
    "multiple_current": "error",
    "critical_nulls": "error",
    "orphan_product": "error",
    "orphan_branch": "error",
    "negative_money": "error",
    "nonpositive_quantity": "error",
    "rating_range": "warning",
}
_NON_EMPTY_CHECKS = {
    "bronze_rows",
    "fact_rows",
    "product_line_rows",
    "current_branches",
}
_ROW_COUNT_METRICS = {
    BRONZE.name: "bronze_rows",
    PRODUCT_LINES.name: "product_line_rows",
    BRANCHES.name: "branch_rows",
    FACTS.name: "fact_rows",
}


class ValidationError(RuntimeError):
    """Raised when the warehouse fails blocking checks. The message lists all of them."""


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the validation suite.

    `min_fact_coverage` is the minimum ratio of facts to eligible bronze rows, clamped to [0, 1].
    """

    min_fact_coverage: float = 0.98
    fail_on_warnings: bool = False


@dataclass(frozen=True)
class CheckResult:
    check_name: str
    severity: str
    observed: float | None
    passed: bool
    blocks: bool


@dataclass(frozen=True)
class Validation:
    """The results of all checks for one warehouse state."""

    checks: list[CheckResult]
    row_counts: dict[str, int]
    examples: dict[str, list[str]]

    @property
    def passed(self) -> bool:
        return not any(check.blocks for check in self.checks)

    def enforce(self) -> None:
        """If validation failed, raise a single `ValidationError` listing every blocking check."""
        if not self.passed:
            failures = [self._describe(check) for check in self.checks if check.blocks]
            raise ValidationError("Validation failed: " + "; ".join(failures))

    def report(self) -> None:
        """Log the row counts, warnings and overall result without raising."""
        logger.info("Row counts: %s", self.row_counts)
        for check in self.checks:
            if not check.passed and not check.blocks:
                logger.warning("Validation warning: %s", self._describe(check))
        try:
            self.enforce()
        except ValidationError as error:
            logger.error("%s", error)
        else:
            logger.info("Validation passed")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        ddl = "check_name string, severity string, observed double, passed boolean, blocks boolean"
        return create_literal_df(spark, map(asdict, self.checks), ddl)

    def _describe(self, check: CheckResult) -> str:
        examples = self.examples.get(check.check_name)
        message = f"{check.check_name} ({check.severity}) is {check.observed}"
        return f"{message}, such as {examples}" if examples else message


def validate(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    settings: QualitySettings = QualitySettings(),
) -> Validation:
    """Evaluate every check. A table missing from `tables` is reported and treated as empty."""
    missing_tables = [table for table in WAREHOUSE_TABLES if table.name not in tables]
    all_tables = {
        **tables,
        **{
            table.name: create_literal_df(spark, [], table.ddl)
            for table in missing_tables
        },
    }
    versioned_tables = {
        name: _with_state_range(df, 0, 0) for name, df in all_tables.items()
    }
    facts = versioned_tables.pop(FACTS.name)
    versioned_tables[FACT_TALLIES.name] = compute_fact_tallies(
        facts, "first_state", "last_state"
    )
    counts, duplicate_counts = run_concurrently(
        spark,
        lambda: _collect_state_metrics(versioned_tables),
        lambda: count_duplicate_hashes(facts),
    )
    counts[0].update(
        tables_missing=len(missing_tables), duplicate_hashes=duplicate_counts.get(0, 0)
    )
    return _build_validation(
        counts[0], settings, lambda: facts, [table.name for table in missing_tables]
    )


def validate_releases(
    releases: Sequence[Release],
    duplicate_counts: Sequence[int],
    settings: QualitySettings,
) -> list[Validation]:
    """Validate each of a sequence of consecutive releases, whose fact tallies must be up to date.

    Results cover the full tables, but facts are read only to sample bad dates when there are any.
    """
    table_names = [
        table.name for table in (BRONZE, PRODUCT_LINES, BRANCHES, FACT_TALLIES)
    ]
    read_tasks = [
        partial(_read_across_releases, releases, name) for name in table_names
    ]
    counts = _collect_state_metrics(
        dict(
            zip(table_names, run_concurrently(releases[0].warehouse.spark, *read_tasks))
        )
    )
    for release, duplicate_count in zip(releases, duplicate_counts):
        counts[release.number].update(duplicate_hashes=duplicate_count)
    return [
        _build_validation(
            counts[release.number], settings, partial(release.read, FACTS.name), []
        )
        for release in releases
    ]


def compute_fact_tallies(facts: DataFrame, *group_columns: str) -> DataFrame:
    """Count rows and row-level rule violations in one scan, as `schema.FACT_TALLIES`.

    The counts are additive across any partitioning of the facts.
    """
    conditions = {
        "fact_rows": "true",
        "bad_dates": _bad_date_expr(facts),
        "critical_nulls": rules.CRITICAL_NULL,
        "negative_money": rules.NEGATIVE_MONEY,
        "nonpositive_quantity": rules.NONPOSITIVE_QUANTITY,
        "rating_range": rules.INVALID_RATING,
    }
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    grouped = facts.groupBy(*group_columns, "product_line_key", "branch_key")
    return grouped.agg(*alias_exprs(sales_key="max(sales_key)", **counts))


def count_duplicate_hashes(facts: DataFrame) -> dict[int, int]:
    """Count duplicated row hashes in each state from `first_state` to `last_state`.

    Null counts as one hash value. Duplicates are ruled out by shuffling 8-byte fingerprints instead
    of 64-byte hashes, and full hashes are compared only where fingerprints repeat.
    """
    hashes = facts.selectExpr(
        "first_state", "last_state", "row_hash", "xxhash64(row_hash) AS mark"
    )
    with Scratch(facts.sparkSession) as scratch:
        duplicate_fingerprints = scratch.materialize(
            hashes.groupBy("mark").count().filter("count > 1")
        )
        if duplicate_fingerprints.isEmpty():
            return {}
        candidates = _explode_states(
            skew_safe_join(hashes, duplicate_fingerprints, "mark", "left_semi")
        )
        duplicate_hashes = (
            candidates.groupBy("state", "row_hash").count().filter("count > 1")
        )
        return dict(duplicate_hashes.groupBy("state").count().collect())


def _collect_state_metrics(
    versioned_tables: Mapping[str, DataFrame],
) -> dict[int, Counter]:
    """Collect metrics per state. Each row belongs to states `first_state` through `last_state`."""
    table_metrics = [
        _bronze_counts(versioned_tables[BRONZE.name]),
        _product_line_counts(versioned_tables[PRODUCT_LINES.name]),
        _branch_counts(versioned_tables[BRANCHES.name]),
        _fact_counts(
            versioned_tables[FACT_TALLIES.name],
            versioned_tables[PRODUCT_LINES.name],
            versioned_tables[BRANCHES.name],
        ),
    ]
    counts = defaultdict(Counter)
    for row in reduce(DataFrame.union, table_metrics).collect():
        counts[row.state].update(row.counts)
    return counts


def _build_validation(
    counts: Counter,
    settings: QualitySettings,
    read_facts: Callable[[], DataFrame],
    missing_tables: list[str],
) -> Validation:
    return Validation(
        [_evaluate_check(name, counts, settings) for name in SEVERITIES],
        {table: counts[metric] for table, metric in _ROW_COUNT_METRICS.items()},
        {
            "tables_missing": missing_tables,
            "bad_dates": _sample_bad_dates(read_facts()) if counts["bad_dates"] else [],
        },
    )


def _evaluate_check(
    name: str, counts: Counter, settings: QualitySettings
) -> CheckResult:
    severity = SEVERITIES[name]
    observed = counts[name]
    if name != "fact_coverage":
        passed = observed > 0 if name in _NON_EMPTY_CHECKS else observed == 0
    elif counts["eligible_hashes"]:
        observed = counts["fact_rows"] / counts["eligible_hashes"]
        passed = observed >= min(max(settings.min_fact_coverage, 0.0), 1.0)
    else:
        severity = "warning"
        observed = None
        passed = False
    is_blocking = not passed and (severity != "warning" or settings.fail_on_warnings)
    return CheckResult(name, severity, observed, passed, is_blocking)


def _bronze_counts(bronze: DataFrame) -> DataFrame:
    return _aggregate_by_state(
        _explode_states(bronze),
        bronze_rows="count(*)",
        eligible_hashes=f"count(DISTINCT IF({rules.ELIGIBLE}, row_hash, NULL))",
    )


def _product_line_counts(product_lines: DataFrame) -> DataFrame:
    return _aggregate_by_state(
        _explode_states(product_lines), product_line_rows="count(*)"
    )


def _branch_counts(branches: DataFrame) -> DataFrame:
    counts_by_branch = (
        _explode_states(branches)
        .groupBy("state", "branch_code")
        .agg(*alias_exprs(versions="count(*)", current_rows="count_if(is_current = 1)"))
    )
    return _aggregate_by_state(
        counts_by_branch,
        branch_rows="sum(versions)",
        current_branches="sum(current_rows)",
        multiple_current="count_if(current_rows > 1)",
    )


def _fact_counts(
    tallies: DataFrame, product_lines: DataFrame, branches: DataFrame
) -> DataFrame:
    state_tallies = _explode_states(tallies)
    for key, dimension in (
        ("product_line_key", product_lines),
        ("branch_key", branches),
    ):
        dimension_keys = (
            _explode_states(dimension)
            .selectExpr("state", key, f"true AS known_{key}")
            .distinct()
        )
        state_tallies = state_tallies.join(dimension_keys, ["state", key], "left")
    return _aggregate_by_state(
        state_tallies,
        **{name: f"sum({name})" for name in FACT_TALLIES.columns if name in SEVERITIES},
        orphan_product="sum(IF(known_product_line_key, 0, fact_rows))",
        orphan_branch="sum(IF(known_branch_key, 0, fact_rows))",
    )


def _sample_bad_dates(facts: DataFrame) -> list[str]:
    invalid_facts = facts.filter(_bad_date_expr(facts))
    dates = (
        invalid_facts.selectExpr("string(txn_date) AS txn_date")
        .distinct()
        .orderBy("txn_date")
    )
    return [row.txn_date for row in dates.take(BAD_DATE_SAMPLE_SIZE)]


def _bad_date_expr(facts: DataFrame) -> str:
    return rules.has_malformed_date(dict(facts.dtypes)["txn_date"])


def _aggregate_by_state(rows: DataFrame, **counts: str) -> DataFrame:
    entries = ", ".join(f"'{name}', {aggregate}" for name, aggregate in counts.items())
    return rows.groupBy("state").agg(*alias_exprs(counts=f"map({entries})"))


def _with_state_range(rows: DataFrame, first_state: int, last_state: int) -> DataFrame:
    return rows.selectExpr(
        "*", f"{first_state} AS first_state", f"{last_state} AS last_state"
    )


def _explode_states(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "explode(sequence(first_state, last_state)) AS state")


def _read_across_releases(releases: Sequence[Release], name: str) -> DataFrame:
    """Read each of a table's rows once, tagged with the range of releases that contain it."""
    releases_by_folder = defaultdict(list)
    for release in releases:
        for folder in release.tables[name].folders:
            releases_by_folder[folder].append(release.number)
    folders_by_range = defaultdict(list)
    for folder, release_numbers in releases_by_folder.items():
        folders_by_range[release_numbers[0], release_numbers[-1]].append(folder)

    latest = releases[-1]
    range_dfs = [
        _with_state_range(
            latest.warehouse.read(replace(latest.tables[name], folders=folders)),
            *state_range,
        )
        for state_range, folders in (folders_by_range or {(0, 0): []}).items()
    ]
    return reduce(DataFrame.union, range_dfs)
