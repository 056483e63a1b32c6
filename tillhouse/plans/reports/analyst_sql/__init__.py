"""Reports written as Spark SQL files, which also serve as examples for analysts."""

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.reports.sql_tables import build_tables
from tillhouse.sources.sql_files import run_sql_file
from tillhouse.sources.warehouse import Release, Warehouse


def run(
    spark: SparkSession, report_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL file from this package, even when the library is shipped as a zip archive."""
    with resources.as_file(resources.files(__name__) / f"{report_name}.sql") as path:
        return run_sql_file(spark, f"file:{path.resolve().as_posix()}", tables)


def build(
    warehouse: Warehouse, folder_name: str, tables: Mapping[str, DataFrame]
) -> Release:
    """Build the tables defined by the SQL files in a subfolder of this package."""
    with resources.as_file(resources.files(__name__) / folder_name) as path:
        return build_tables(warehouse, f"file:{path.resolve().as_posix()}", tables)
