"""Ingest each landing CSV record into the raw (bronze) history once, with its source file path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.csv_records import detect_layouts
from tillhouse.plans.ingest.landing import (
    read_records,
    log_unreadable_files,
    build_typed_records,
)
from tillhouse.schema import RECORD_TYPES, Table
from tillhouse.sources.landing import HAS_UNSUPPORTED_NAME, IS_CSV, list_files
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, Warehouse

RAW_HISTORY = Table(
    "bronze_history", {"file_path": "string", "row_hash": "string", **RECORD_TYPES}
)

# One row per processed file, with its column positions or the reason it was unreadable.
PROCESSED_FILES = Table(
    "bronze_history_files",
    {
        "file_path": "string",
        "readable": "boolean",
        "reason": "string",
        "positions": "array<int>",
    },
)

_UNSTREAMABLE_FILE_CONDITION = f"file_bytes = 0 OR {HAS_UNSUPPORTED_NAME}"


def append_new_files(
    files: DataFrame,
    release: Release,
    scratch: Scratch,
    *,
    landing: str,
    date_formats: Sequence[str] = (),
) -> Release:
    """Append the records from a micro-batch of new files and log any unreadable files."""
    warehouse = release.warehouse
    files = scratch.materialize(files)
    if files.isEmpty() and RAW_HISTORY.name in release.tables:
        return release
    records = read_records(files, landing, scratch)
    file_metadata = detect_layouts(records, files).selectExpr(*PROCESSED_FILES.columns)
    staged_metadata = warehouse.write(PROCESSED_FILES.name, file_metadata)
    layouts = warehouse.read(staged_metadata)
    log_unreadable_files(layouts)
    staged_records = warehouse.write(
        RAW_HISTORY.name, build_typed_records(records, layouts, date_formats)
    )
    return release.appending(staged_metadata).appending(staged_records)


def ingest_unstreamable_files(
    warehouse: Warehouse, landing: str, date_formats: Sequence[str] = ()
) -> Release:
    """Ingest files that the streaming source skips: empty files and those with unsupported names.

    Run this each time the stream stops.
    """
    release = warehouse.latest()
    skipped = list_files(warehouse.spark, landing).filter(
        f"{IS_CSV} AND ({_UNSTREAMABLE_FILE_CONDITION})"
    )
    if PROCESSED_FILES.name in release.tables:
        skipped = skipped.join(
            release.read(PROCESSED_FILES.name), "file_path", "left_anti"
        )
    with Scratch(warehouse.spark) as scratch:
        source_options = {"landing": landing, "date_formats": date_formats}
        return append_new_files(skipped, release, scratch, **source_options).publish()
