"""Select and read CSV files from a landing folder."""

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import alias_exprs
from tillhouse.operators.cleaning import clean_records
from tillhouse.operators.csv_records import conform_records, detect_layouts, split_cells
from tillhouse.schema import RECORD_COLUMNS
from tillhouse.session import create_literal_df, log_row_warnings
from tillhouse.sources.csv_blocks import read_record_texts
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import EXPORT_FOLDER, IS_CSV, to_arrow_uri, list_files
from tillhouse.sources.scratch import Scratch

logger = logging.getLogger(__name__)


def select_largest_csv_files(files: DataFrame) -> DataFrame:
    """Return file counts and the largest CSV file per export folder, breaking ties by lowest path.

    Exports include previews and samples, which are always smaller than the full data file.
    """
    return (
        files.groupBy(*alias_exprs(folder=EXPORT_FOLDER))
        .agg(
            *alias_exprs(
                file_count="count(*)",
                csv_count=f"count_if({IS_CSV})",
                best=f"min(struct(-file_bytes AS smallness, file_path)) FILTER (WHERE {IS_CSV})",
            )
        )
        .selectExpr(
            "*", "best.file_path AS chosen_path", "-best.smallness AS chosen_bytes"
        )
        .drop("best")
    )


def read_records(files: DataFrame, landing: str, scratch: Scratch) -> DataFrame:
    """Read and materialize the CSV records from `files` without opening any other file."""
    record_texts = read_record_texts(files, to_arrow_uri(files.sparkSession, landing))
    return scratch.materialize(split_cells(record_texts))


def log_unreadable_files(layouts: DataFrame) -> None:
    """Log a warning for each unreadable file, identifying the invalid columns or records."""
    log_row_warnings(
        logger, layouts, "'Unreadable file ' || file_path || ': ' || reason"
    )


def inspect_landing(spark: SparkSession, landing: str) -> tuple[DataFrame, DataFrame]:
    """Return the records and layouts of all CSV files, logging any unreadable files."""
    scratch = Scratch(spark)
    files = scratch.materialize(list_files(spark, landing).filter(IS_CSV))
    records = read_records(files, landing, scratch)
    layouts = scratch.materialize(detect_layouts(records, files))
    log_unreadable_files(layouts)
    return records, layouts


def build_typed_records(
    records: DataFrame, layouts: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean and hash the records from readable files, retaining each record's `file_path`."""
    cleaned = clean_records(conform_records(records, layouts), date_formats)
    return cleaned.selectExpr("file_path", "row_hash", *RECORD_COLUMNS)


def read_landing(
    spark: SparkSession, landing: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Read all readable CSV files into one typed DataFrame, using each file's own header."""
    return build_typed_records(*inspect_landing(spark, landing), date_formats)


def read_csv_file(
    spark: SparkSession, path: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file into a typed DataFrame. Raises ValueError with the reason if unreadable."""
    scratch, (parent_dir, file_name) = Scratch(spark), posixpath.split(path)
    folder = Folder(spark, parent_dir or ".")
    if not folder.exists(file_name):
        raise FileNotFoundError(f"There is no file {path}")
    file_info = {"file_path": file_name, "file_bytes": folder.total_bytes(file_name)}
    files = create_literal_df(spark, [file_info], "file_path string, file_bytes bigint")
    records = read_records(files, folder.uri, scratch)
    layouts = scratch.materialize(detect_layouts(records, files))
    if reason := layouts.first().reason:
        raise ValueError(f"{path} is unreadable: {reason}")
    return build_typed_records(records, layouts, date_formats)
