"""CSV exports for spreadsheets and dashboards, with lossless write/read round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Use standard CSV. Spark's defaults would escape quotes with a backslash and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader converts fields equal to `nullValue` to null. With a sentinel that matches no real
# value, only unquoted empty fields become null and quoted empty strings are preserved.
_SENTINEL_VALUE = "￿\u0000"


def write_export(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. File name order preserves any sort order."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, paths: Sequence[str], ddl: str) -> DataFrame:
    """Read CSV exports, failing on any row or header that does not match the `ddl` schema."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        list(paths),
        schema=ddl,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_SENTINEL_VALUE,
    )
