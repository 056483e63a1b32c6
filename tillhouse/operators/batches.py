"""Preparation and validation of batches, the unit of loading.

The loading operators take cleaned records with a `batch_at` column. Records with the same value
form one batch, and that timestamp is recorded on everything the batch adds to the warehouse.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.functions.times import from_micros, instant
from tillhouse.operators.cleaning import clean_records

VIOLATION_COLUMNS = ("repeated_hashes", "fractional_quantities", "conflicting_branches")


@dataclass(frozen=True)
class BatchValidationResult:
    """Whether a batch may be loaded. `faults` holds the non-zero violation counts.

    `digest` is a checksum of the row hashes, which distinguishes a redelivered batch from a
    different batch with the same timestamp.
    """

    batch_at: datetime
    record_count: int
    digest: int
    faults: dict[str, int]

    @property
    def accepted(self) -> bool:
        return not self.faults

    @property
    def reason(self) -> str:
        return ", ".join(
            f"{n} {name.replace('_', ' ')}" for name, n in self.faults.items()
        )


def prepare_feed_batches(
    feed: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean a raw feed and treat each delivery as one batch."""
    return clean_records(feed, date_formats).selectExpr(
        "*", "delivered_at AS batch_at", "delivered_at AS extracted_at"
    )


def prepare_bronze_batch(bronze: DataFrame) -> DataFrame:
    """Treat the bronze table as one batch at its latest extraction time, without re-cleaning it."""
    latest_micros = bronze.selectExpr("unix_micros(max(extracted_at))").first()[0]
    return bronze.selectExpr(
        "*",
        f"timestamp_micros({latest_micros or 0}) AS batch_at",
        "false AS fractional_quantity",
    )


def find_conflicting_branches(records: DataFrame) -> DataFrame:
    """Return the (`batch_at`, `branch`) pairs that map to more than one city."""
    return (
        records.filter("branch IS NOT NULL AND city IS NOT NULL")
        .select("batch_at", "branch", "city")
        .distinct()
        .groupBy("batch_at", "branch")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def validate_batches(records: DataFrame) -> DataFrame:
    """Return each batch's record count, `digest`, violation counts and `accepted` flag."""
    hash_counts = records.groupBy("batch_at", "row_hash").agg(
        *alias_exprs(copies="count(*)", fractional="count_if(fractional_quantity)")
    )
    checks = hash_counts.unionByName(
        find_conflicting_branches(records), allowMissingColumns=True
    )
    return (
        checks.groupBy("batch_at")
        .agg(
            *alias_exprs(
                record_count="sum(copies)",
                digest="bit_xor(xxhash64(row_hash))",
                repeated_hashes="count_if(copies > 1)",
                fractional_quantities="sum(fractional)",
                conflicting_branches="count(branch)",
            )
        )
        .selectExpr("*", f"{' + '.join(VIOLATION_COLUMNS)} = 0 AS accepted")
    )


def collect_batch_validations(records: DataFrame) -> list[BatchValidationResult]:
    """Collect the output of `validate_batches` as one result per batch, oldest first."""
    rows = (
        validate_batches(records)
        .selectExpr("*", "unix_micros(batch_at) AS micros")
        .collect()
    )
    return [
        BatchValidationResult(
            from_micros(row.micros),
            row.record_count,
            row.digest,
            {column: row[column] for column in VIOLATION_COLUMNS if row[column]},
        )
        for row in sorted(rows, key=lambda row: row.micros)
    ]


def filter_accepted_records(
    records: DataFrame, results: Iterable[BatchValidationResult]
) -> DataFrame:
    """Return the records of the batches in `results` that passed validation."""
    timestamps = [instant(result.batch_at) for result in results if result.accepted]
    return records.filter(
        f"batch_at IN ({', '.join(timestamps)})" if timestamps else "false"
    )
