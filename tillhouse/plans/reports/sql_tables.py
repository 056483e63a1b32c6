"""Materialize tables from a folder of analyst SQL files."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.schema import BOOKKEEPING_TABLES
from tillhouse.sources.folders import Folder
from tillhouse.sources.sql_files import run_sql
from tillhouse.sources.warehouse import Release, Warehouse


def table_name(file_name: str) -> str:
    """Derive a table name from a file name: `02 Monthly margins.sql` becomes `monthly_margins`."""
    return re.sub(r"\W+", "_", file_name.removesuffix(".sql").lower()).lstrip(
        "0123456789_"
    )


def build_tables(
    warehouse: Warehouse, sql_dir: str, sources: Mapping[str, DataFrame]
) -> Release:
    """Run the `.sql` files in name order, materializing each result for later files to query.

    The new tables are published atomically, so nothing is replaced if a file fails. To make
    division by zero return null, open the warehouse and the sources in a session from
    `build_non_ansi_session`.
    """
    folder = Folder(warehouse.spark, sql_dir)
    table_names = {file: table_name(file) for file in folder.glob("*.sql")}
    if not table_names:
        raise FileNotFoundError(f"{sql_dir} holds no .sql file")
    reserved_names = {"", *sources, *(table.name for table in BOOKKEEPING_TABLES)}
    if conflicts := [
        file for file, name in table_names.items() if name in reserved_names
    ]:
        raise FileExistsError(
            f"These files need a table name of their own: {', '.join(conflicts)}"
        )

    release = warehouse.latest()
    tables = dict(sources)
    for file, name in table_names.items():
        result_df = run_sql(warehouse.spark, folder.read_text(file), tables)
        release = release.replacing(warehouse.write(name, result_df))
        tables[name] = release.read(name)
    return release.publish()
