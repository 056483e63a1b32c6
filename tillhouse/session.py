"""Spark session builders and utilities."""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_WARNINGS_HERE = 1000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. If omitted, `spark-submit` sets `master`."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def build_non_ansi_session(spark: SparkSession) -> SparkSession:
    """Create a separate non-ANSI session, where division by zero and invalid casts return null."""
    non_ansi_spark = spark.newSession()
    for key, value in {**spark.conf.getAll, "spark.sql.ansi.enabled": "false"}.items():
        if spark.conf.isModifiable(key):
            non_ansi_spark.conf.set(key, value)
    return non_ansi_spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def log_row_warnings(logger: logging.Logger, df: DataFrame, message_expr: str) -> None:
    """Evaluate the SQL expression `message_expr` per row and log non-null results as warnings.

    The driver logs up to `MAX_WARNINGS_HERE`. If there are more, the executors also write all of
    them to their own logs.
    """
    messages = df.selectExpr(f"{message_expr} AS message").filter("message IS NOT NULL")
    first_rows = messages.take(MAX_WARNINGS_HERE + 1)
    logger_name = logger.name
    for row in first_rows[:MAX_WARNINGS_HERE]:
        logger.warning("%s", row.message)

    def log_on_executor(batches):
        for batch in batches:
            for message in batch["message"].to_pylist():
                logging.getLogger(logger_name).warning("%s", message)
            yield batch

    if len(first_rows) > MAX_WARNINGS_HERE:
        warning_count = messages.mapInArrow(log_on_executor, messages.schema).count()
        logger.warning(
            "All %d warnings of this kind are in the executors' logs", warning_count
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Run sequentially, a small write would leave the cluster idle while a large one waits. All
    actions finish before any exception is raised, and they inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows that can be read without a Python worker."""
    return spark.sql(
        "SELECT inline(from_json(:rows, :schema))",
        args={"rows": json.dumps(list(rows)), "schema": f"array<struct<{ddl}>>"},
    )
