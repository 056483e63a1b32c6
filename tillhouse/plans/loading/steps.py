"""Individual load steps, for repairs and for schedulers that run them as separate tasks.

Each step reads the latest release, then publishes and returns a new release with its changes.
"""

import logging

from pyspark.sql import DataFrame

from tillhouse.operators import dimensions, facts
from tillhouse.operators.batches import (
    filter_accepted_records,
    collect_batch_validations,
)
from tillhouse.operators.dimensions import BRANCH, PRODUCT_LINE
from tillhouse.plans.loading import fact_index
from tillhouse.plans.loading.loader import FACT_REVISION
from tillhouse.schema import BRANCHES, BRONZE, FACTS, PRODUCT_LINES
from tillhouse.sources.months import choose_month_partitioning
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, StoredTable, Warehouse

logger = logging.getLogger(__name__)


def refresh_bronze(warehouse: Warehouse, records: DataFrame) -> Release:
    """Overwrite bronze with the latest batch that passes validation, if there is one."""
    release = warehouse.latest()
    for result in reversed(collect_batch_validations(records)):
        if result.accepted:
            bronze_df = filter_accepted_records(records, [result]).selectExpr(
                *BRONZE.columns
            )
            return release.replacing(warehouse.write(BRONZE.name, bronze_df)).publish()
        logger.warning(
            "Batch %s refused: %s", result.batch_at.isoformat(), result.reason
        )
    return release


def insert_product_lines(warehouse: Warehouse, records: DataFrame) -> Release:
    """Insert new product lines into the dimension. Existing rows are never modified."""
    release = warehouse.latest()
    existing_df = release.read(PRODUCT_LINES.name)
    new_members_df = dimensions.build_new_members(
        PRODUCT_LINE, existing_df, records, records.count()
    )
    return release.appending(
        warehouse.write(PRODUCT_LINES.name, new_members_df)
    ).publish()


def upsert_branches(warehouse: Warehouse, records: DataFrame) -> Release:
    """Add SCD Type 2 versions for new and moved branches, unless a batch has conflicting cities."""
    release = warehouse.latest()
    return _write_branch_versions(release, release.read(BRANCHES.name), records)


def rebuild_branches(
    warehouse: Warehouse, records: DataFrame, latest_by: str
) -> Release:
    """Rebuild the branch history from all past batches.

    If a batch lists several cities for a branch, the record with the highest `latest_by` is used.
    Surrogate keys are reassigned, so this raises ValueError if the warehouse already has facts.
    """
    release = warehouse.latest()
    if FACTS.name in release.tables and release.tables[FACTS.name].folders:
        raise ValueError(
            "Rebuilding the branch history would change the keys that facts point to"
        )
    empty_df = warehouse.read(StoredTable(BRANCHES.name, BRANCHES.ddl))
    return _write_branch_versions(release, empty_df, records, latest_by)


def append_facts(
    warehouse: Warehouse,
    batch_df: DataFrame,
    product_lines: DataFrame,
    branches: DataFrame,
) -> Release:
    """Append the batch's new sales, resolving keys against the dimensions as provided.

    Row hashes must be unique within the batch. Records with no matching dimension row are counted
    and skipped.
    """
    release = warehouse.latest()
    record_count = log_missing_dimensions(
        facts.resolve_dimension_keys(batch_df, product_lines, branches)
    )
    stored_hashes_df = fact_index.lookup_stored_hashes(release, batch_df, record_count)
    with Scratch(warehouse.spark) as scratch:
        if is_indexed := fact_index.is_indexed(release):
            stored_hashes_df = scratch.materialize(stored_hashes_df)
        new_records_df = batch_df.join(stored_hashes_df, "row_hash", "left_anti")
        loadable_df = facts.resolve_dimension_keys(
            new_records_df, product_lines, branches
        ).filter(facts.LOADABLE)
        sales_df = facts.assign_sales_keys(
            scratch.materialize(loadable_df), fact_index.read_stored_keys(release)
        )
        output_df = sales_df.selectExpr(*FACTS.columns, "0 AS batch")
        written_facts = warehouse.write(
            FACTS.name,
            output_df,
            choose_month_partitioning(record_count),
            by_batch=True,
        )
        next_release = release.appending(written_facts)
        if is_indexed:
            next_release = fact_index.index_new_facts(
                release, written_facts, stored_hashes_df, 1
            ).added_to(release, 0)
    return next_release.publish(**{FACT_REVISION: release.number})


def log_missing_dimensions(resolved_df: DataFrame) -> int:
    """Log the number of dated rows with a missing dimension key and return the total row count.

    `resolved_df` is the output of `facts.resolve_dimension_keys`.
    """
    total_count, missing_count = resolved_df.selectExpr(
        "count(*)", f"count_if({facts.MISSING_DIMENSION_KEY})"
    ).first()
    level = logging.WARNING if missing_count else logging.INFO
    logger.log(level, "%d dated records skipped for a missing dimension", missing_count)
    return total_count


def _write_branch_versions(
    release: Release,
    existing_df: DataFrame,
    records: DataFrame,
    latest_by: str | None = None,
) -> Release:
    """Merge and publish branch versions, or return `release` unchanged if cities conflict.

    The records are scanned once: the conflict check, row count and merge all use the much smaller
    set of materialized branch states.
    """
    with Scratch(release.warehouse.spark) as scratch:
        states_df = scratch.materialize(
            dimensions.get_batch_states(BRANCH, records, latest_by)
        )
        city_counts_df = states_df.groupBy("batch_at", "branch_code").count()
        state_count, conflict_count = city_counts_df.selectExpr(
            "count(*)", "count_if(count > 1)"
        ).first()
        if conflict_count:
            logger.warning(
                "Branch changes refused: %d branches have several cities",
                conflict_count,
            )
            return release
        merged_df = dimensions.merge_versions(
            BRANCH, existing_df, states_df, state_count
        ).hint("rebalance")
        return release.replacing(
            release.warehouse.write(BRANCHES.name, merged_df)
        ).publish()
