"""File discovery and delivery log access for the landing folder.

Every top-level entry except the delivery log is an export folder. Files are identified by their
path relative to the landing folder. Functions that run on executors are nested so that they are
pickled by value and executors only need PyArrow installed.
"""

from contextlib import AbstractContextManager
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently, configured, create_literal_df
from tillhouse.sources.folders import Folder

# Optional table of `file_path` and `delivered_at` that the producer maintains alongside the files.
DELIVERY_LOG = "delivery_log.parquet"

EXPORT_FOLDER = "substring_index(file_path, '/', 1)"
IS_CSV = "endswith(file_path, '.csv')"
# Spark treats names with a leading underscore or dot as hidden, and cannot open names with a colon.
HAS_UNSUPPORTED_NAME = "file_path RLIKE '(^|/)[_.]|:[^/]*$'"

_ENTRY_SCHEMA = (
    "file_path string, is_file boolean, file_bytes bigint, modified_at timestamp"
)
_ENTRIES_PER_BATCH = 10_000
_LISTING_TASKS_PER_CORE = 4


def list_files(spark: SparkSession, landing: str) -> DataFrame:
    """List all files recursively as `file_path`, `file_bytes` and `modified_at`.

    Spark's file sources skip empty and hidden files, but empty exports need to be detected.
    Instead, the top level is listed once and executors walk the export folders.
    """
    uri = to_arrow_uri(spark, landing)
    root = create_literal_df(
        spark, [{"file_path": "", "is_file": False}], _ENTRY_SCHEMA
    )
    exports = _expand_folders(root, uri, recursive=False).filter(
        f"file_path <> '{DELIVERY_LOG}'"
    )
    repartitioned = exports.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return (
        _expand_folders(repartitioned, uri, recursive=True)
        .filter("is_file")
        .drop("is_file")
    )


def stream_csv_files(
    spark: SparkSession, landing: str, max_files: int | None = None
) -> DataFrame:
    """Stream `file_path` and `file_bytes` once per new CSV file of any age, without opening it.

    Empty files and unsupported file names are skipped. Run the stream within `bulk_listing`.
    The result is coalesced because Spark partitions the scan as if it had to read the contents,
    with only a few dozen files per task.
    """
    root = Folder(spark, landing)
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv", maxFileAge="36500d")
        .load(root.uri, maxFilesPerTrigger=max_files or 100_000)
        .filter("_metadata.file_name NOT LIKE '%:%'")
        .selectExpr(
            f"substr(path, {len(root.uri) + 2}) AS file_path", "length AS file_bytes"
        )
        .filter(f"file_bytes > 0 AND NOT {HAS_UNSUPPORTED_NAME}")
        .coalesce(spark.sparkContext.defaultParallelism)
    )


def bulk_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing at a few tasks per core and disable the listing cache.

    A file stream lists all export folders on every poll, then lists each new file again. By
    default each path gets its own task, whose overhead far exceeds the listing cost, and a
    listing cache entry that no later micro-batch reads.
    """
    parallelism = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }
    return configured(spark, settings)


def find_delivery_log(spark: SparkSession, landing: str) -> DataFrame | None:
    root = Folder(spark, landing)
    return (
        read_delivery_log(spark, root / DELIVERY_LOG)
        if root.exists(DELIVERY_LOG)
        else None
    )


def read_delivery_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery log from Parquet, or from a `.csv` file with a header and ISO timestamps."""
    log_df = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return log_df.selectExpr("file_path", "timestamp(delivered_at) AS delivered_at")


def unpack_archive(archive: DataFrame, landing: str) -> None:
    """Extract archived files byte for byte into a landing folder and append to its delivery log.

    Executors write the files. The writes are idempotent, so task retries are safe.
    """
    uri = to_arrow_uri(archive.sparkSession, landing)

    def write_files(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_text"]
            ):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(
                        f"{path!r} is not a plain path inside the landing folder"
                    )
                target = f"{root}/{path}"
                filesystem.create_dir(target.rpartition("/")[0])
                with filesystem.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
        yield from ()

    file_writes = archive.select("file_path", "file_text").mapInArrow(
        write_files, "file_path string"
    )
    log_writer = archive.select("file_path", "delivered_at").write.mode("append")
    run_concurrently(
        archive.sparkSession,
        file_writes.write.format("noop").mode("append").save,
        lambda: log_writer.parquet(f"{landing}/{DELIVERY_LOG}"),
    )


def _expand_folders(entries: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each folder entry with its contents, passing file entries through unchanged."""

    def iter_entries(batch):
        filesystem, root = fs.FileSystem.from_uri(uri)
        for entry in batch.to_pylist():
            if entry["is_file"]:
                yield entry
                continue
            folder = f"{root}/{entry['file_path']}".rstrip("/")
            selector = fs.FileSelector(
                folder, allow_not_found=True, recursive=recursive
            )
            for file_info in filesystem.get_file_info(selector):
                yield {
                    "file_path": file_info.path[len(root) + 1 :],
                    "is_file": file_info.is_file,
                    "file_bytes": file_info.size,
                    "modified_at": file_info.mtime,
                }

    def expand_batches(batches):
        for batch in batches:
            for chunk in batched(iter_entries(batch), _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a URI that PyArrow file systems accept."""
    scheme, _, rest = Folder(spark, location).uri.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
