"""Record-level validation of the raw feed: parse failure metrics and quarantining."""

from pyspark.sql import DataFrame

from tillhouse.functions import cells, alias_exprs
from tillhouse.operators.cleaning import clean_records
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schema import RECORD_COLUMNS, RECORD_TYPES
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, Warehouse

ACCEPTED_RECORDS = "accepted_records"
QUARANTINED_RECORDS = "quarantined_records"

_TYPED_COLUMNS = [
    column for column, data_type in RECORD_TYPES.items() if data_type != "string"
]

_REJECTION_REASON = """CASE
    WHEN fractional_quantity THEN 'fractional_quantity'
    WHEN txn_date IS NULL THEN 'undated'
    WHEN product_line IS NULL THEN 'no_product_line'
    WHEN branch IS NULL THEN 'no_branch' END"""


def summarize_parse_failures(feed: DataFrame) -> DataFrame:
    """Count missing, unparseable and parsed values per delivery and typed column.

    Also reports the most frequent unparseable value.
    """
    # Most records parse cleanly, so grouping by failure pattern first leaves few rows to unpivot.
    # Parsed values are encoded as null and missing values as an empty string.
    failure_exprs = {
        column: f"IF({column} IS NULL, coalesce({cells.text(f'raw.{column}')}, ''), NULL)"
        for column in _TYPED_COLUMNS
    }
    return (
        _clean_preserving_raw(feed)
        .groupBy("delivered_at", *alias_exprs(**failure_exprs))
        .count()
        .unpivot(["delivered_at", "count"], _TYPED_COLUMNS, "column_name", "cell")
        .groupBy("delivered_at", "column_name", "cell")
        .agg(*alias_exprs(n="sum(count)"))
        .groupBy("delivered_at", "column_name")
        .agg(
            *alias_exprs(
                missing_count="sum(IF(cell = '', n, 0))",
                unparsed_count="sum(IF(cell <> '', n, 0))",
                parsed_count="sum(IF(cell IS NULL, n, 0))",
                top_unparsed="min(IF(cell <> '', struct(-n, cell), NULL)).cell",
            )
        )
    )


def quarantine_invalid_records(warehouse: Warehouse, feed: DataFrame) -> Release:
    """Write cleaned valid records and quarantine the rest with raw values and a rejection reason.

    Valid records are deduplicated by hash within each delivery, keeping the lowest `record_id`.
    """
    validated = _clean_preserving_raw(feed).selectExpr(
        "*", f"{_REJECTION_REASON} AS fault"
    )
    with Scratch(warehouse.spark) as scratch:
        duplicates = scratch.materialize(
            validated.groupBy("delivered_at", "row_hash")
            .agg(
                *alias_exprs(
                    first_sound="min(IF(fault IS NULL, record_id, NULL))",
                    copies="count(*)",
                )
            )
            .filter("copies > 1")
        )
        classified = skew_safe_join(
            validated, duplicates, ["delivered_at", "row_hash"], "left"
        ).selectExpr(
            "*",
            "coalesce(fault, IF(record_id > first_sound, 'repeated', 'accepted')) AS outcome",
        )
        id_columns = ["record_id", "delivered_at", "row_hash"]
        accepted = classified.filter("outcome = 'accepted'").selectExpr(
            *id_columns, *RECORD_COLUMNS
        )
        quarantined = classified.filter("outcome <> 'accepted'").selectExpr(
            *id_columns, "outcome", "raw.*"
        )
        written_tables = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(ACCEPTED_RECORDS, accepted),
            lambda: warehouse.write(QUARANTINED_RECORDS, quarantined),
        )
    return warehouse.latest().replacing(*written_tables).publish()


def _clean_preserving_raw(feed: DataFrame) -> DataFrame:
    return clean_records(
        feed.selectExpr("*", f"struct({', '.join(RECORD_COLUMNS)}) AS raw")
    )
