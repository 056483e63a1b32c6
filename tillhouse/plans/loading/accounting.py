"""Load auditing: track inserted, rejected and deferred records."""

from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions import all_not_null, alias_exprs
from tillhouse.operators import dimensions, facts
from tillhouse.operators.batches import (
    filter_accepted_records,
    collect_batch_validations,
)
from tillhouse.operators.dimensions import BRANCH, PRODUCT_LINE
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schema import RECORD_COLUMNS
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, Warehouse

RELEASED_RECORDS = "released_records"
PENDING_RECORDS = "waiting_records"

_LEDGER_COUNTS = (
    "undated",
    "rejected",
    "already_loaded",
    "inserted",
    "new_product_lines",
    "opened_versions",
    "closed_versions",
)


def get_rejected_rows(resolved: DataFrame) -> DataFrame:
    """Return unloadable `facts.resolve_dimension_keys` rows with their first rejection reason."""
    reason_expr = """CASE
        WHEN txn_date IS NULL THEN 'undated'
        WHEN product_line_key IS NULL AND branch_key IS NULL THEN 'unknown_both'
        WHEN product_line_key IS NULL THEN 'unknown_product_line'
        ELSE 'unknown_branch' END"""
    return resolved.filter(f"NOT {facts.LOADABLE}").selectExpr(
        "row_hash",
        f"{reason_expr} AS reason",
        "branch",
        "product_line",
        "txn_date",
        "total",
    )


def build_run_ledger(
    records: DataFrame,
    product_lines: DataFrame,
    branches: DataFrame,
    stored_facts: DataFrame,
) -> DataFrame:
    """Compute per-batch load metrics as a dry run, without modifying the given tables.

    Each record in a loaded batch counts as `undated`, `rejected`, `already_loaded` or `inserted`.
    """
    required_columns = [
        "row_hash",
        "branch",
        "city",
        "product_line",
        "txn_date",
        "fractional_quantity",
    ]
    scratch = Scratch(records.sparkSession)
    records = scratch.materialize(records.selectExpr("batch_at", *required_columns))
    validations = collect_batch_validations(records)
    accepted = filter_accepted_records(records, validations)

    branch_states = dimensions.get_batch_states(BRANCH, accepted)
    new_versions = dimensions.build_version_timeline(
        BRANCH, branches, branch_states
    ).filter("opened_at IS NOT NULL")
    branch_availability = scratch.materialize(
        facts.get_branch_availability(accepted, branches)
    )
    flagged = facts.with_loadable_flag(accepted, branch_availability)
    record_count = sum(
        validation.record_count for validation in validations if validation.accepted
    )
    first_loads = (
        facts.exclude_known_hashes(
            flagged.filter("loadable"), stored_facts, record_count
        )
        .groupBy("row_hash")
        .agg(*alias_exprs(batch_at="min(batch_at)"))
    )
    batches = create_literal_df(
        records.sparkSession,
        [
            {
                "batch_at": validation.batch_at.isoformat(),
                "accepted": validation.accepted,
                "record_count": validation.record_count,
            }
            for validation in validations
        ],
        "batch_at timestamp, accepted boolean, record_count bigint",
    )
    # Count every loadable record as already loaded, then subtract one for each first-time insert.
    metric_dfs = [
        batches,
        flagged.selectExpr(
            "batch_at",
            "int(txn_date IS NULL) AS undated",
            "int(txn_date IS NOT NULL AND NOT loadable) AS rejected",
            "int(loadable) AS already_loaded",
        ),
        first_loads.selectExpr("batch_at", "1 AS inserted", "-1 AS already_loaded"),
        dimensions.find_missing_members(
            PRODUCT_LINE, product_lines, accepted
        ).selectExpr("created_at AS batch_at", "1 AS new_product_lines"),
        new_versions.selectExpr(
            "opened_at AS batch_at",
            "1 AS opened_versions",
            "int(replaces) AS closed_versions",
        ),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy(*alias_exprs(delivered_at="batch_at"))
        .agg(
            *alias_exprs(
                status="IF(bool_or(accepted), 'loaded', 'refused')",
                record_count="sum(record_count)",
                **{metric: f"coalesce(sum({metric}), 0)" for metric in _LEDGER_COUNTS},
            )
        )
        .withColumn("stored", stored_facts.selectExpr("count(*)").scalar())
        .selectExpr(
            "* EXCEPT (stored)",
            "stored + sum(inserted) OVER (ORDER BY delivered_at) AS fact_rows",
        )
    )


def defer_unknown_branch_sales(
    warehouse: Warehouse, records: DataFrame, branches: DataFrame
) -> Release:
    """Defer sales that a load would reject because their branch has no known city yet.

    If a later batch supplies the city, the sale is written to the released table with that city
    and batch timestamp, ready to load. Otherwise it is written to the pending table. Batches that
    fail validation are ignored. Both tables are overwritten, so `records` must include all history
    back to the oldest pending record.
    """
    current_branches = branches.filter("is_current = 1").selectExpr(
        "branch_code AS branch"
    )
    accepted = filter_accepted_records(records, collect_batch_validations(records))
    with Scratch(warehouse.spark) as scratch:
        unmatched = scratch.materialize(
            skew_safe_join(accepted, current_branches, "branch", "left_anti")
        )
        branch_availability = scratch.materialize(
            facts.get_branch_availability(unmatched, branches)
        )
        deferred = (
            facts.with_loadable_flag(unmatched, branch_availability)
            .filter(
                f"NOT branch_known AND {all_not_null('txn_date', 'product_line', 'branch')}"
            )
            .selectExpr(
                "record_id",
                "row_hash",
                *(
                    "first_city AS city" if column == "city" else column
                    for column in RECORD_COLUMNS
                ),
                "batch_at AS held_at",
                "first_city_at AS released_at",
            )
        )
        written_tables = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(
                RELEASED_RECORDS, deferred.filter("released_at IS NOT NULL")
            ),
            lambda: warehouse.write(
                PENDING_RECORDS, deferred.filter("released_at IS NULL")
            ),
        )
    return warehouse.latest().replacing(*written_tables).publish()
