"""Deduplicate streamed sales against the full history, with no time limit."""

from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.operators.facts import prefilter_by_hash
from tillhouse.operators.ordered import first_per_key
from tillhouse.sources.hash_index import build_index_entries, search_index
from tillhouse.sources.months import SALE_MONTH, choose_month_partitioning, read_months
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, StoredTable, Warehouse

HISTORICAL_HASHES = "earlier_fact_hashes"


def with_historical_hashes(release: Release, earlier: DataFrame) -> Release:
    """Return the release with a hash index of facts that predate the stream, built only once."""
    if HISTORICAL_HASHES in release.tables:
        return release
    entries = build_index_entries(earlier)
    month_expr = choose_month_partitioning(earlier.count())
    return release.replacing(
        release.warehouse.write(HISTORICAL_HASHES, entries, month_expr)
    )


def write_first_seen_records(
    records: DataFrame,
    release: Release,
    history_table: str,
    scratch: Scratch,
    arrived_at: str = "delivered_at",
    index: str | None = None,
) -> StoredTable:
    """Write the earliest record for each hash not found in `history_table` or the hash `index`.

    The caller appends the result to `history_table`. The hash includes the date, so only the months
    present in the micro-batch are searched. `dropDuplicates` is unsuitable because it keeps an
    arbitrary duplicate within a micro-batch rather than the earliest.
    """
    deduped = first_per_key(records, ["row_hash"], [arrived_at, "record_id"])
    if history_table not in release.tables and index is None:
        return _initialize_history(release.warehouse, history_table, deduped)

    deduped = scratch.materialize(deduped)
    month_counts = dict(
        deduped.selectExpr(f"{SALE_MONTH} AS month").groupBy("month").count().collect()
    )
    months = list(month_counts)
    row_count = sum(month_counts.values())
    seen_dfs = [search_index(release, index, deduped, row_count)] if index else []
    if history_table in release.tables:
        seen_dfs.append(
            prefilter_by_hash(
                read_months(release, history_table, months), deduped, row_count
            )
        )
    seen_hashes = reduce(DataFrame.union, (df.select("row_hash") for df in seen_dfs))
    new_records = deduped.join(seen_hashes, "row_hash", "left_anti").selectExpr(
        *records.columns
    )
    return release.warehouse.write(
        history_table, new_records, choose_month_partitioning(row_count)
    )


def _initialize_history(
    warehouse: Warehouse, history_table: str, deduped: DataFrame
) -> StoredTable:
    """Write the first batch with no lookup, partitioning a large backlog to avoid full scans."""
    staged = warehouse.write(history_table, deduped)
    df = warehouse.read(staged)
    month_expr = choose_month_partitioning(df.count())
    return warehouse.write(history_table, df, month_expr) if month_expr else staged
