"""Monthly partitioning, partition pruning and compaction for sales tables."""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.functions import to_sql_literals
from tillhouse.functions.times import year_month
from tillhouse.sources.warehouse import Release, get_partition_value

UNDATED = "undated"
SALE_MONTH = f"coalesce({year_month('txn_date')}, '{UNDATED}')"

# Below this row count the data fits in a few files, and partitioning would create many tiny ones.
MIN_SALES_TO_SPLIT = 2_000_000

SMALL_FOLDER_BYTES = 256 * 1024 * 1024


def choose_month_partitioning(sales: int) -> str | None:
    """Return the month partition expression for `Warehouse.write`, or None for a low row count."""
    return SALE_MONTH if sales >= MIN_SALES_TO_SPLIT else None


def get_sale_months(sales: DataFrame) -> list[str]:
    """Return the distinct sale months as yyyy-MM, with `UNDATED` for null dates."""
    return [row[0] for row in sales.selectExpr(SALE_MONTH).distinct().collect()]


def filter_by_months(sales: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter sales to the given months with a predicate that lets Parquet skip row groups."""
    conditions = [_month_predicate(month) for month in months] or ["false"]
    return sales.filter(" OR ".join(conditions))


def read_months(release: Release, name: str, months: Collection[str]) -> DataFrame:
    """Read the given months of a stored table, pruning other partitions before file listing."""
    return filter_by_months(
        release.warehouse.read(release.tables[name].touching(months)), months
    )


def compacted(release: Release, name: str) -> Release:
    """Compact a table's small files and return the updated, unpublished release.

    Small writes are repartitioned by month, along with the small files that late-arriving sales
    add to older months. Large folders are left unchanged. A table without a date column is
    compacted into one folder.
    """
    warehouse = release.warehouse
    table = release.tables[name]
    small = table.only(
        lambda folder: warehouse.root.total_bytes(folder) < SMALL_FOLDER_BYTES
    )
    folder_counts = Counter(
        get_partition_value(folder, "month") for folder in small.folders
    )
    if None not in folder_counts:
        small = small.only(
            lambda folder: folder_counts[get_partition_value(folder, "month")] > 1
        )
    if not small.folders:
        return release
    df = warehouse.read(small)
    if "txn_date" in df.columns:
        return release.swapping(small, warehouse.write(name, df, SALE_MONTH))
    return release.swapping(small, warehouse.write(name, df.hint("rebalance")))


def _month_predicate(month: str) -> str:
    if month == UNDATED:
        return "txn_date IS NULL"
    first_day = f"DATE {to_sql_literals(f'{month}-01')}"
    return f"(txn_date >= {first_day} AND txn_date <= last_day({first_day}))"
