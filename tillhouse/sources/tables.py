"""Read tables from a data directory and import them into a warehouse.

A data directory is either a warehouse root or a directory with one `<table>.parquet` per table.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import FACTS, LANDING_ARCHIVE, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import unpack_archive
from tillhouse.sources.months import SALE_MONTH
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, Warehouse


def find_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    """Return the tables that exist, keyed by name. Warehouse tables all come from one release."""
    release = Warehouse(spark, data_dir).latest()
    root, dfs = release.warehouse.root, {}
    for table in tables:
        parquet_path = f"{table.name}.parquet"
        if table.name in release.tables:
            dfs[table.name] = release.read(table.name)
        elif root.exists(parquet_path):
            dfs[table.name] = spark.read.schema(table.ddl).parquet(root / parquet_path)
    return dfs


def require_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    """Return the tables keyed by name, raising FileNotFoundError if any is missing."""
    dfs = find_tables(spark, data_dir, *tables)
    if missing := [table.name for table in tables if table.name not in dfs]:
        raise FileNotFoundError(f"{data_dir} lacks {', '.join(missing)}")
    return dfs


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Return the tables as DataFrames in the requested order."""
    return list(require_tables(spark, data_dir, *tables).values())


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def import_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], by_month: bool = False
) -> Release:
    """Copy the tables into a warehouse and publish them atomically.

    `by_month` partitions the fact table by month, so later updates rewrite only affected months.
    """
    month_exprs = {FACTS.name: SALE_MONTH} if by_month else {}
    tasks = [
        partial(warehouse.write, name, tables[name], month_exprs.get(name))
        for name in tables
    ]
    return (
        warehouse.latest()
        .replacing(*run_concurrently(warehouse.spark, *tasks))
        .publish()
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse on shared storage that is deleted at interpreter exit."""
    return Warehouse(spark, Scratch(spark) / "warehouse")


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table, by_month: bool = False
) -> Warehouse:
    """Copy the tables into a scratch warehouse, for jobs that must not modify their input."""
    warehouse = create_scratch_warehouse(spark)
    import_tables(warehouse, require_tables(spark, data_dir, *tables), by_month)
    return warehouse


def restore_landing(spark: SparkSession, data_dir: str) -> str:
    """Unpack the landing archive into a scratch landing directory and return its path."""
    landing_dir = Scratch(spark) / "landing"
    unpack_archive(read_table(spark, data_dir, LANDING_ARCHIVE), landing_dir)
    return landing_dir
