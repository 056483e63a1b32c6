"""Maintaining insert-only and versioned (slowly changing, type 2) dimensions.

Both take any number of batches at once, with the result of loading them one after the other.
`record_count`, where a caller knows it, lets the keys of a small load be assigned more cheaply.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions import all_not_null, alias_exprs
from tillhouse.functions.times import instant
from tillhouse.operators.keys import assign_keys
from tillhouse.schema import BRANCHES, PRODUCT_LINES, Table


@dataclass(frozen=True)
class Dimension:
    """How records feed a dimension table.

    `source` is the record column that holds the `natural_key`. A change in any `tracked` column
    opens a new version.
    """

    table: Table
    key: str
    natural_key: str
    source: str
    tracked: tuple[str, ...] = ()

    @property
    def state(self) -> str:
        return f"struct({', '.join(self.tracked)})"


PRODUCT_LINE = Dimension(
    PRODUCT_LINES, "product_line_key", "product_line_name", "product_line"
)
BRANCH = Dimension(BRANCHES, "branch_key", "branch_code", "branch", tracked=("city",))


def find_missing_members(
    spec: Dimension, stored: DataFrame, records: DataFrame
) -> DataFrame:
    """The natural keys that the dimension lacks; `created_at` is the first batch to name each."""
    return (
        records.filter(all_not_null(spec.source))
        .groupBy(*alias_exprs(**{spec.natural_key: spec.source}))
        .agg(*alias_exprs(created_at="min(batch_at)"))
        .join(stored, spec.natural_key, "left_anti")
    )


def build_new_members(
    spec: Dimension,
    stored: DataFrame,
    records: DataFrame,
    record_count: int | None = None,
) -> DataFrame:
    """The rows to add to an insert-only dimension."""
    unseen = find_missing_members(spec, stored, records)
    return _assign_surrogate_keys(spec, unseen, stored, record_count).selectExpr(
        *spec.table.columns
    )


def get_current_versions(
    spec: Dimension, stored: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """The key and tracked columns of each member's current version: the newest, if several."""
    tracked = {column: f"max_by({column}, {spec.key})" for column in spec.tracked}
    return (
        stored.filter("is_current = 1")
        .groupBy(*per, spec.natural_key)
        .agg(*alias_exprs(**{spec.key: f"max({spec.key})"}, **tracked))
    )


def get_batch_states(
    spec: Dimension, records: DataFrame, latest_by: str | None = None
) -> DataFrame:
    """What each batch says about each member: natural key, `batch_at` and tracked columns.

    Records that lack any of these say nothing. Where those of one batch disagree, the one with
    the highest `latest_by` wins. Without that column the batches must have passed the gate.
    """
    stated = records.filter(all_not_null(spec.source, *spec.tracked))
    member = alias_exprs(**{spec.natural_key: spec.source})
    if latest_by is None:
        return stated.select(*member, "batch_at", *spec.tracked).distinct()
    return (
        stated.groupBy(*member, "batch_at", *spec.tracked)
        .agg(*alias_exprs(last_said=f"max({latest_by})"))
        .groupBy(spec.natural_key, "batch_at")
        .agg(*alias_exprs(state=f"max_by({spec.state}, last_said)"))
        .select(spec.natural_key, "batch_at", "state.*")
    )


def build_version_timeline(
    spec: Dimension, stored: DataFrame, states: DataFrame
) -> DataFrame:
    """The stored versions as they are, and those of the `batch_states` that open a version.

    `opened_at` and `closed_at` are the batches that open and close a row, if any do. `replaces`
    tells whether a version is closed for it. A member's current version and its states form a
    chain, in which a state counts only if it differs from the one before.
    """
    member = f"PARTITION BY {spec.natural_key}"
    current_key = f"max(IF(is_current = 1, {spec.key}, NULL)) OVER ({member})"
    along_chain = f"OVER ({member}, in_chain ORDER BY opened_at NULLS FIRST)"
    stated = states.withColumnRenamed("batch_at", "opened_at")
    return (
        stored.unionByName(stated, allowMissingColumns=True)
        .selectExpr(
            "*", f"opened_at IS NOT NULL OR {spec.key} <=> {current_key} AS in_chain"
        )
        .selectExpr("*", f"lag({spec.state}) {along_chain} AS state_before")
        .filter(f"opened_at IS NULL OR state_before IS DISTINCT FROM {spec.state}")
        .selectExpr(
            *stored.columns,
            "opened_at",
            f"lead(opened_at) {along_chain} AS closed_at",
            "state_before IS NOT NULL AS replaces",
        )
    )


def merge_versions(
    spec: Dimension,
    stored: DataFrame,
    states: DataFrame,
    record_count: int | None = None,
) -> DataFrame:
    """The whole versioned dimension after all batches. Members they do not mention stay current."""
    return _close_versions(
        spec,
        _build_history(spec, stored, states, record_count),
        "closed_at IS NOT NULL",
    )


def merge_versions_per_batch(
    spec: Dimension,
    stored: DataFrame,
    states: DataFrame,
    batch_times: Sequence[datetime],
    record_count: int | None = None,
) -> DataFrame:
    """The whole versioned dimension as it stands after each batch, told apart by `batch_at`."""
    times = ", ".join(map(instant, batch_times))
    snapshots = (
        _build_history(spec, stored, states, record_count)
        .selectExpr("*", f"explode(array({times})) AS batch_at")
        .filter("opened_at IS NULL OR opened_at <= batch_at")
    )
    return _close_versions(spec, snapshots, "closed_at <= batch_at", "batch_at")


def _assign_surrogate_keys(
    spec: Dimension, new: DataFrame, stored: DataFrame, record_count: int | None
) -> DataFrame:
    order = {"batch": "created_at", "identity": spec.natural_key}
    return assign_keys(new, spec.key, after=stored, at_most=record_count, **order)


def _build_history(
    spec: Dimension, stored: DataFrame, states: DataFrame, record_count: int | None
) -> DataFrame:
    """The `timeline` with its new versions filled in as current rows. Nothing is closed yet."""
    rows = build_version_timeline(spec, stored, states)
    opened = rows.filter("opened_at IS NOT NULL").selectExpr(
        spec.natural_key,
        *spec.tracked,
        "opened_at AS valid_from",
        "1 AS is_current",
        "opened_at AS created_at",
        "opened_at",
        "closed_at",
    )
    keyed = _assign_surrogate_keys(spec, opened, stored, record_count)
    return rows.filter("opened_at IS NULL").unionByName(keyed, allowMissingColumns=True)


def _close_versions(
    spec: Dimension, history: DataFrame, closed: str, *keep: str
) -> DataFrame:
    # A member and the start of its version identify a row, so two versions cannot start together.
    clash = f"raise_error('A second version would start at the same time: ' || {spec.natural_key})"
    changed = {
        "valid_to": f"""CASE WHEN closed_at = valid_from THEN {clash}
            WHEN {closed} THEN closed_at ELSE valid_to END AS valid_to""",
        "is_current": f"IF({closed}, 0, is_current) AS is_current",
    }
    return history.selectExpr(
        *(changed.get(name, name) for name in spec.table.columns), *keep
    )
