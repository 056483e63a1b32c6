"""Run ad hoc SQL queries against the warehouse tables."""

import posixpath
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

# Temp views are session-scoped, so a query must be resolved before another thread replaces them.
_TEMP_VIEW_LOCK = threading.Lock()


def run_sql_file(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the single query in a UTF-8 file. Comments and a trailing semicolon are allowed."""
    parent, filename = posixpath.split(str(path))
    return run_sql(spark, Folder(spark, parent or ".").read_text(filename), tables)


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register each table as a temporary view under its name and run the query.

    Only queries are allowed. Statements with side effects are rejected with a parse error.
    """
    with _TEMP_VIEW_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        # `spark.sql` executes commands eagerly, so use DESCRIBE QUERY to reject them first.
        spark.sql(f"DESCRIBE QUERY\n{query}")
        return spark.sql(query)
