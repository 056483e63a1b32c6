"""Table storage with atomic multi-table commits.

Parquet has no transactions and cannot be overwritten while it is being read. Each write therefore
goes to a new folder, which is invisible to readers until it is referenced by a *release*: a small
JSON manifest listing the folders of each table. Readers use the latest release.

    <root>/_releases/0000000007.json
    <root>/<table>/<write id>/[batch=<n>/][month=<yyyy-MM>/]part-*.parquet

Assumes a single writer at a time. This module never deletes folders; a retention job can find
unreferenced ones with `Warehouse.unused_folders`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.exports import read_export, write_export
from tillhouse.sources.folders import Folder

RELEASES_DIR = "_releases"

# A row's batch partition value, parsed from its file path. Only valid on a stored table's scan.
SOURCE_BATCH = (
    "int(substring_index(substring_index(_metadata.file_path, '/batch=', -1), '/', 1))"
)


def get_partition_value(folder: str, key: str) -> str | None:
    """Return the value of the `key=value` segment in the folder's path, or None if absent."""
    return dict(
        segment.split("=") for segment in folder.split("/") if "=" in segment
    ).get(key)


@dataclass(frozen=True)
class StoredTable:
    """A table's metadata and some or all of its data folders."""

    name: str
    ddl: str
    folders: list[str] = field(default_factory=list)
    format: str = "parquet"

    @property
    def has_months(self) -> bool:
        return any(get_partition_value(folder, "month") for folder in self.folders)

    def only(self, predicate: Callable[[str], bool]) -> StoredTable:
        return replace(
            self, folders=[folder for folder in self.folders if predicate(folder)]
        )

    def of_batch(self, batch_number: int) -> StoredTable:
        return self.only(
            lambda folder: get_partition_value(folder, "batch") == str(batch_number)
        )

    def holding(self, file_paths: DataFrame) -> StoredTable:
        """Select the folders containing the files listed in a single-column DataFrame."""
        folder_expr = (
            "regexp_extract(path, '/([^/]+/[0-9a-f]{32}(/[^/]+=[^/]+)*)/[^/]+$', 1)"
        )
        rows = (
            file_paths.toDF("path")
            .distinct()
            .selectExpr(folder_expr)
            .distinct()
            .collect()
        )
        return self.only({row[0] for row in rows}.__contains__)

    def without(self, other: StoredTable) -> StoredTable:
        excluded = set(other.folders)
        return self.only(lambda folder: folder not in excluded)

    def touching(self, months: Collection[str]) -> StoredTable:
        """Select the partitions for these months, plus any folders not partitioned by month."""
        return self.only(
            lambda folder: get_partition_value(folder, "month") in (None, *months)
        )


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of all tables, and the base for building the next release."""

    warehouse: Warehouse
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(f"{self.warehouse.root.uri} has no table {name}")
        return self.warehouse.read(self.tables[name])

    def added_since(self, earlier: Release, name: str) -> DataFrame:
        """Return the rows appended to a table since an earlier release."""
        return self.warehouse.read(self.tables[name].without(earlier.tables[name]))

    def replacing(self, *tables: StoredTable) -> Release:
        """Return a snapshot in which the given tables fully replace those of the same name."""
        return replace(
            self, tables={**self.tables, **{table.name: table for table in tables}}
        )

    def appending(self, staged: StoredTable) -> Release:
        """Return a snapshot with the staged folders appended, creating their table if needed."""
        table = self.tables.get(staged.name, replace(staged, folders=[]))
        if table.ddl != staged.ddl:
            raise ValueError(f"{table.name} holds ({table.ddl}), not ({staged.ddl})")
        return self.replacing(replace(table, folders=table.folders + staged.folders))

    def swapping(self, old: StoredTable, new: StoredTable) -> Release:
        """Return a snapshot with a table's `old` folders replaced by the rewritten `new` ones."""
        return self.replacing(self.tables[old.name].without(old)).appending(new)

    def noting(self, **notes: Any) -> Release:
        return replace(self, notes={**self.notes, **notes})

    def publish(self, **notes: Any) -> Release:
        """Commit this snapshot as the latest release. Raises FileExistsError on a write conflict.

        Notes are metadata carried forward to later releases. Jobs store their progress in them,
        so that data and progress are committed atomically.
        """
        release = replace(self.noting(**notes), number=self.number + 1)
        tables = [asdict(table) for table in release.tables.values()]
        self.warehouse.root.create_text(
            _release_file(release.number),
            json.dumps(
                {"number": release.number, "tables": tables, "notes": release.notes}
            ),
        )
        return release


class Warehouse:
    """A collection of tables under one root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def latest(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        manifest_path = self.root.last(f"{RELEASES_DIR}/*.json")
        return self._open(manifest_path) if manifest_path else Release(self)

    def release(self, number: int) -> Release:
        """Return a release by number. It stays readable as long as its folders are retained."""
        return self._open(_release_file(number))

    def read(self, table: StoredTable) -> DataFrame:
        paths = [self.root / folder for folder in table.folders]
        if not paths:
            return self.spark.createDataFrame([], table.ddl).limit(0)
        if table.format == "csv":
            return read_export(self.spark, paths, table.ddl)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def write(
        self,
        name: str,
        rows: DataFrame,
        month: str | None = None,
        by_batch: bool = False,
    ) -> StoredTable:
        """Stage rows for a table without publishing them.

        With `by_batch`, `batch` is dropped from the stored schema and used as a partition column,
        so each batch can be published separately. The SQL expression `month` partitions the output
        in the same way. Monthly writes are rebalanced first, so that a large month is written by
        many tasks and a small one by a single task.
        """
        partition_cols = ["batch"] if by_batch else []
        folder = _new_folder(name)
        ddl = _schema_ddl(rows, leave_out=partition_cols)
        if month:
            partition_cols.append("month")
            rows = rows.selectExpr("*", f"{month} AS month").hint(
                "rebalance", *partition_cols
            )
        rows.write.partitionBy(*partition_cols).parquet(self.root / folder)
        return StoredTable(
            name, ddl, self.root.glob(folder + "/*=*" * len(partition_cols))
        )

    def export(self, name: str, rows: DataFrame) -> StoredTable:
        """Stage rows as CSV, preserving their order, without publishing them."""
        folder = _new_folder(name)
        write_export(rows, self.root / folder)
        return StoredTable(name, _schema_ddl(rows), [folder], "csv")

    def unused_folders(self) -> list[str]:
        """List folders not in the latest release: superseded, failed or in-progress writes."""
        referenced = {
            str(path)
            for table in self.latest().tables.values()
            for folder in map(PurePosixPath, table.folders)
            for path in (folder, *folder.parents)
        }
        pattern = "*/" + "[0-9a-f]" * 32
        unused = [
            write_dir
            for write_dir in self.root.glob(pattern)
            if write_dir not in referenced
        ]
        for partition in self.root.glob(f"{pattern}/*=*") + self.root.glob(
            f"{pattern}/*=*/*=*"
        ):
            if (
                partition not in referenced
                and str(PurePosixPath(partition).parent) in referenced
            ):
                unused.append(partition)
        return [self.root / folder for folder in unused]

    def _open(self, name: str) -> Release:
        manifest = json.loads(self.root.read_text(name))
        tables = {table["name"]: StoredTable(**table) for table in manifest["tables"]}
        return Release(self, manifest["number"], tables, manifest["notes"])


def _release_file(number: int) -> str:
    return f"{RELEASES_DIR}/{number:010d}.json"


def _new_folder(table_name: str) -> str:
    return f"{table_name}/{uuid.uuid4().hex}"


def _schema_ddl(rows: DataFrame, leave_out: Collection[str] = ()) -> str:
    columns = [
        (column, dtype) for column, dtype in rows.dtypes if column not in leave_out
    ]
    return ", ".join(
        f"{_quote_identifier(column)} {dtype}" for column, dtype in columns
    )


def _quote_identifier(name: str) -> str:
    return (
        name
        if name.isascii() and name.isidentifier()
        else f"`{name.replace('`', '``')}`"
    )
