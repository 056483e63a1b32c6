"""Warehouse table maintenance: bootstrapping, corrections, merges, rollback and compaction.

Only folders containing affected rows are rewritten. The rest carry over to the next release.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillhouse.functions.amounts import at_four_places
from tillhouse.functions.times import from_micros, instant
from tillhouse.operators.facts import prefilter_by_hash
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordered import first_per_key
from tillhouse.plans.analysis.product_lines import group_spellings
from tillhouse.plans.loading import fact_index
from tillhouse.plans.loading.loader import (
    FACT_REVISION,
    LOAD_WATERMARK,
    get_load_watermark,
)
from tillhouse.schema import (
    BOOKKEEPING_TABLES,
    BRANCHES,
    FACTS,
    LOADED_BATCHES,
    LOADED_FILES,
    PRODUCT_LINES,
)
from tillhouse.session import run_concurrently, log_row_warnings
from tillhouse.sources.months import SALE_MONTH, compacted, read_months
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, StoredTable, Warehouse

logger = logging.getLogger(__name__)

# One row per product line merged into another: `old_key`, `old_name`, `new_key` and `new_name`.
MERGED_PRODUCT_LINES = "merged_product_lines"

# One row per updated fact: its original file, its values before and after, and `corrected`, which
# is false if they differ only beyond four decimal places.
CORRECTIONS = "fact_corrections"

# Columns that can change in a redelivered record without changing its row hash.
CORRECTABLE_COLUMNS = (
    "unit_price",
    "quantity",
    "tax_5_percent",
    "cogs",
    "gross_income",
    "rating",
    "payment",
    "customer_type",
    "gender",
)


def bootstrap_warehouse(
    warehouse: Warehouse,
    product_lines: DataFrame,
    branches: DataFrame,
    facts: DataFrame,
) -> Release:
    """Initialize an empty warehouse from silver tables. Their last load time is the watermark."""
    release = warehouse.latest()
    if release.tables:
        raise FileExistsError(f"{warehouse.root.uri} already holds a warehouse")
    written_tables = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(PRODUCT_LINES.name, product_lines),
        lambda: warehouse.write(BRANCHES.name, branches),
        lambda: warehouse.write(FACTS.name, facts, SALE_MONTH),
    )
    timestamps_df = facts.select("loaded_at").union(branches.select("valid_from"))
    watermark_micros = timestamps_df.selectExpr("unix_micros(max(loaded_at))").first()[
        0
    ]
    notes = (
        {}
        if watermark_micros is None
        else {LOAD_WATERMARK: from_micros(watermark_micros).isoformat()}
    )
    return release.replacing(*written_tables).publish(**notes)


def merge_corrections(warehouse: Warehouse, records: DataFrame) -> Release:
    """Update each fact from the latest record with the same row hash, and log the changes.

    The regular load is insert-only and would ignore these records. This merge is idempotent.
    """
    release = warehouse.latest()
    with Scratch(warehouse.spark) as scratch:
        changes_df = _find_corrections(release.read(FACTS.name), records, scratch)
        audit_table = warehouse.write(CORRECTIONS, changes_df)
    changes_df = warehouse.read(audit_table)

    affected = release.tables[FACTS.name].holding(changes_df.select("file"))
    if not affected.folders:
        return release.appending(audit_table).publish()
    update_exprs = {
        name: f"IF(after IS NULL, {name}, after.{name}) AS {name}"
        for name in CORRECTABLE_COLUMNS
    }
    corrected_df = skew_safe_join(
        warehouse.read(affected),
        changes_df.select("sales_key", "after"),
        "sales_key",
        "left",
    ).selectExpr(*(update_exprs.get(name, name) for name in FACTS.columns))
    next_release = release.swapping(
        affected, _rewrite_folders(warehouse, affected, corrected_df)
    )
    return next_release.appending(audit_table).publish(
        **{FACT_REVISION: release.number}
    )


def merge_product_lines(warehouse: Warehouse) -> Release:
    """Merge each product line's spelling variants into the one with most sales, remapping facts.

    Both tables are updated in one release, so readers never see orphaned facts.
    """
    release = warehouse.latest()
    product_lines = release.read(PRODUCT_LINES.name)
    facts = release.read(FACTS.name)
    sales_counts_df = product_lines.join(
        facts.groupBy("product_line_key").count(), "product_line_key", "left"
    )
    name_counts_df = sales_counts_df.selectExpr(
        "product_line_name AS product_line", "nvl(count, 0) AS record_count"
    )
    renames_df = group_spellings(name_counts_df).filter(
        "product_line <> suggested_name"
    )
    keys_df = product_lines.select("product_line_key", "product_line_name")
    audit_table = warehouse.write(
        MERGED_PRODUCT_LINES,
        renames_df.selectExpr("product_line AS old_name", "suggested_name AS new_name")
        .join(keys_df.toDF("old_key", "old_name"), "old_name")
        .join(keys_df.toDF("new_key", "new_name"), "new_name"),
    )
    merges_df = warehouse.read(audit_table)
    log_row_warnings(
        logger, merges_df, """'Merged "' || old_name || '" into "' || new_name || '"'"""
    )

    key_mapping_df = merges_df.selectExpr("old_key AS product_line_key", "new_key")
    fact_files_df = facts.selectExpr(
        "product_line_key", "input_file_name() AS file"
    ).distinct()
    affected = release.tables[FACTS.name].holding(
        fact_files_df.join(key_mapping_df, "product_line_key")[["file"]]
    )
    remapped_df = skew_safe_join(
        warehouse.read(affected), key_mapping_df, "product_line_key", "left"
    ).withColumn("product_line_key", coalesce("new_key", "product_line_key"))
    canonical_lines = warehouse.write(
        PRODUCT_LINES.name,
        product_lines.join(key_mapping_df, "product_line_key", "left_anti"),
    )
    next_release = release.swapping(
        affected,
        _rewrite_folders(warehouse, affected, remapped_df.select(FACTS.columns)),
    )
    return (
        next_release.replacing(canonical_lines)
        .appending(audit_table)
        .publish(**{FACT_REVISION: release.number})
    )


def roll_back(warehouse: Warehouse, cutoff: datetime) -> Release:
    """Delete everything loaded at or after `cutoff` and reopen the branch versions closed since.

    This includes facts from older batches that arrived late, after such a load, since they may
    reference its dimension rows. Remaining rows keep their keys, and the removed batches and files
    can be reloaded.
    """
    release = warehouse.latest()
    cutoff_literal = instant(cutoff)
    late_timestamps = []
    if LOADED_BATCHES.name in release.tables:
        batches_df = release.read(LOADED_BATCHES.name)
        late_batches_df = batches_df.filter(
            f"batch_at < {cutoff_literal} AND loaded_through >= {cutoff_literal}"
        )
        rows = late_batches_df.selectExpr("unix_micros(batch_at)").collect()
        late_timestamps = [instant(from_micros(micros)) for (micros,) in rows]

    def delete_since(
        table_name: str, time_column: str, extra_timestamps: list[str] = late_timestamps
    ) -> tuple[StoredTable, StoredTable]:
        delete_condition = f"({time_column} > {cutoff_literal} OR {time_column} IN ({', '.join([cutoff_literal, *extra_timestamps])}))"
        to_delete_df = release.read(table_name).filter(delete_condition)
        affected = release.tables[table_name].holding(
            to_delete_df.selectExpr("input_file_name()")
        )
        remaining_df = warehouse.read(affected).filter(f"NOT {delete_condition}")
        return affected, _rewrite_folders(warehouse, affected, remaining_df)

    reopen_exprs = {
        "valid_to": f"IF(valid_to >= {cutoff_literal}, NULL, valid_to) AS valid_to",
        "is_current": f"IF(valid_to >= {cutoff_literal}, 1, is_current) AS is_current",
    }
    versions_df = (
        release.read(BRANCHES.name)
        .filter(f"valid_from < {cutoff_literal}")
        .selectExpr(*(reopen_exprs.get(column, column) for column in BRANCHES.columns))
    )
    fact_swap, product_line_swap, branches = run_concurrently(
        warehouse.spark,
        lambda: delete_since(FACTS.name, "loaded_at"),
        lambda: delete_since(PRODUCT_LINES.name, "created_at", extra_timestamps=[]),
        lambda: warehouse.write(BRANCHES.name, versions_df),
    )
    next_release = (
        release.swapping(*fact_swap).swapping(*product_line_swap).replacing(branches)
    )
    for table_name in {LOADED_FILES.name, LOADED_BATCHES.name} & set(release.tables):
        next_release = next_release.swapping(*delete_since(table_name, "batch_at"))
    notes = {FACT_REVISION: release.number}
    if watermark := get_load_watermark(release):
        notes[LOAD_WATERMARK] = min(watermark, cutoff).isoformat()
    return next_release.publish(**notes)


def append_by_month(warehouse: Warehouse, facts: DataFrame) -> Release:
    """Append prepared fact rows partitioned by sale month, creating the table if needed."""
    return (
        warehouse.latest()
        .appending(warehouse.write(FACTS.name, facts, SALE_MONTH))
        .publish()
    )


def read_month(warehouse: Warehouse, month: str) -> DataFrame:
    """Read the facts for one month (yyyy-MM), pruning the other months' partitions."""
    return read_months(warehouse.latest(), FACTS.name, [month])


def compact_facts(warehouse: Warehouse) -> Release:
    """Compact small files in the fact and bookkeeping tables without changing any rows."""
    release = warehouse.latest()
    table_names = [
        table.name
        for table in (FACTS, *BOOKKEEPING_TABLES)
        if table.name in release.tables
    ]
    return fact_index.compact_preserving_index(release, table_names).publish()


def _find_corrections(
    facts: DataFrame, records: DataFrame, scratch: Scratch
) -> DataFrame:
    values_expr = f"struct({', '.join(CORRECTABLE_COLUMNS)})"
    latest_df = scratch.materialize(
        first_per_key(
            records.selectExpr(
                "row_hash", "delivered_at", "record_id", f"{values_expr} AS after"
            ),
            ["row_hash"],
            ["delivered_at DESC", "record_id DESC"],
        )
    )
    existing_df = facts.selectExpr(
        "sales_key", "row_hash", f"{values_expr} AS before", "input_file_name() AS file"
    )
    change_condition = (
        f"{_comparison_struct('before')} IS DISTINCT FROM {_comparison_struct('after')}"
    )
    return (
        prefilter_by_hash(existing_df, latest_df, latest_df.count())
        .join(latest_df, "row_hash")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "sales_key",
            "record_id",
            "file",
            "before",
            "after",
            f"{change_condition} AS corrected",
        )
    )


def _rewrite_folders(
    warehouse: Warehouse, table: StoredTable, df: DataFrame
) -> StoredTable:
    """Write `df` as the replacement for the folders of `table`, using the same partitioning."""
    if not table.folders:
        return table
    return warehouse.write(table.name, df, SALE_MONTH if table.has_months else None)


def _comparison_struct(struct_column: str) -> str:
    fields = [
        (
            at_four_places(f"{struct_column}.{name}")
            if FACTS.types[name] == "double"
            else f"{struct_column}.{name}"
        )
        for name in CORRECTABLE_COLUMNS
    ]
    return f"struct({', '.join(fields)})"
