"""Entry point for the end-to-end load from a landing folder into a validated warehouse."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import alias_exprs
from tillhouse.functions.times import instant
from tillhouse.operators.cleaning import clean_records
from tillhouse.operators.csv_records import conform_records, detect_layouts
from tillhouse.plans.ingest.landing import select_largest_csv_files, read_records
from tillhouse.plans.loading.loader import BatchOutcome, LoadSettings, load_batches
from tillhouse.schema import LOADED_FILES
from tillhouse.session import create_literal_df, log_row_warnings
from tillhouse.sources.landing import (
    EXPORT_FOLDER,
    IS_CSV,
    list_files,
    find_delivery_log,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A processed file is treated as new if any of these columns changes.
_FILE_IDENTITY = ["file_path", "file_bytes", "modified_at"]
_REFUSED_PREFIX = "batch refused: "


def load_landing(
    spark: SparkSession,
    landing: str,
    warehouse_root: str,
    *,
    delivery_log: DataFrame | None = None,
    batch_at: datetime | None = None,
    pick: Literal["largest", "all"] = "largest",
    date_formats: Sequence[str] = (),
    retry_refused: bool = False,
    settings: LoadSettings = LoadSettings(),
) -> list[BatchOutcome]:
    """Load the largest CSV file per export folder, or all CSV files, skipping processed files.

    Files delivered together form one batch. Delivery times come from `delivery_log` (`file_path`,
    `delivered_at`), falling back to the landing folder's own log. Without a log, each export folder
    is a batch, timestamped with its latest modification time. Passing `batch_at` puts all new files
    in a single batch instead.

    Unreadable files and files from refused batches are logged and recorded with the reason. They
    are reprocessed only if they change or, for refused batches, if `retry_refused` is set. Raises
    FileNotFoundError if the landing folder contains no CSV files.
    """
    warehouse = Warehouse(spark, warehouse_root)
    base = warehouse.latest()
    with Scratch(spark) as scratch:
        files = scratch.materialize(list_files(spark, landing))
        if files.filter(IS_CSV).isEmpty():
            raise FileNotFoundError(f"{landing} holds no .csv file")

        pending_files = _select_files(files, pick)
        if LOADED_FILES.name in base.tables:
            processed_files = base.read(LOADED_FILES.name)
            if retry_refused:
                processed_files = processed_files.filter(
                    f"startswith(reason, '{_REFUSED_PREFIX}') IS NOT TRUE"
                )
            pending_files = pending_files.join(
                processed_files, _FILE_IDENTITY, "left_anti"
            )
        if delivery_log is None:
            delivery_log = find_delivery_log(spark, landing)
        pending_files = scratch.materialize(
            _with_batch_times(pending_files, delivery_log, batch_at)
        )

        records = read_records(pending_files, landing, scratch)
        layouts = scratch.materialize(detect_layouts(records, pending_files))
        _log_skipped_files(layouts)

        batched_files = layouts.filter("file_path IS NOT NULL AND batch_at IS NOT NULL")
        raw_records = conform_records(records, batched_files, "batch_at")
        batches = clean_records(raw_records, date_formats).selectExpr(
            "*", "batch_at AS extracted_at"
        )
        outcomes = load_batches(
            warehouse, batches, settings, source_files=batched_files
        )
        _record_files_not_loaded(warehouse, batched_files, outcomes)
        return outcomes


def _select_files(files: DataFrame, pick: str) -> DataFrame:
    """Return the files to load, each with its `folder`.

    With `pick="largest"`, a folder without CSV files yields a row with null file columns.
    """
    if pick == "largest":
        largest_files = select_largest_csv_files(files).selectExpr(
            "folder", "chosen_path AS file_path"
        )
        return largest_files.join(files, "file_path", "left")
    if pick == "all":
        return files.filter(IS_CSV).selectExpr("*", f"{EXPORT_FOLDER} AS folder")
    raise ValueError(f"pick must be 'largest' or 'all', not {pick!r}")


def _with_batch_times(
    files: DataFrame, delivery_log: DataFrame | None, batch_at: datetime | None
) -> DataFrame:
    if batch_at:
        return files.selectExpr("*", f"{instant(batch_at)} AS batch_at")
    if delivery_log is not None:
        delivery_times = delivery_log.groupBy("file_path").agg(
            *alias_exprs(batch_at="max(delivered_at)")
        )
        return files.join(delivery_times, "file_path", "left")
    # Break modification time ties by offsetting folders one microsecond each, in name order.
    offset_expr = "dense_rank() OVER (PARTITION BY changed ORDER BY folder) - 1"
    return (
        files.selectExpr(
            "*", "max(unix_micros(modified_at)) OVER (PARTITION BY folder) AS changed"
        )
        .selectExpr("*", f"timestamp_micros(changed + {offset_expr}) AS batch_at")
        .drop("changed")
    )


def _log_skipped_files(layouts: DataFrame) -> None:
    reason_expr = """CASE
        WHEN file_path IS NULL THEN 'it has no .csv file'
        WHEN NOT readable THEN file_path || ' is unreadable: ' || reason
        WHEN batch_at IS NULL THEN file_path || ' is not in the delivery log' END"""
    log_row_warnings(
        logger,
        layouts,
        f"'Skipped in export folder ' || folder || ': ' || {reason_expr}",
    )


def _record_files_not_loaded(
    warehouse: Warehouse, files: DataFrame, outcomes: Sequence[BatchOutcome]
) -> None:
    """Mark files from refused, previously loaded or empty batches as processed."""
    statuses = [
        {
            "batch_at": outcome.batch_at.isoformat(),
            "status": outcome.status,
            "why": outcome.reason,
        }
        for outcome in outcomes
    ]
    statuses = create_literal_df(
        warehouse.spark, statuses, "batch_at timestamp, status string, why string"
    )
    reason_expr = f"coalesce(reason, IF(status = 'refused', '{_REFUSED_PREFIX}' || why, NULL)) AS reason"
    skipped_files = files.join(statuses, "batch_at", "left").filter(
        "status IS DISTINCT FROM 'loaded'"
    )
    if not skipped_files.isEmpty():
        entries = skipped_files.selectExpr(*_FILE_IDENTITY, "batch_at", reason_expr)
        warehouse.latest().appending(
            warehouse.write(LOADED_FILES.name, entries)
        ).publish()
