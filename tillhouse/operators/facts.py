"""Build fact rows from cleaned records without loading duplicate sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions import all_not_null, alias_exprs
from tillhouse.operators.dimensions import BRANCH, get_current_versions
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.keys import assign_keys

# Filter conditions for the output of `resolve_dimension_keys`.
LOADABLE = all_not_null("txn_date", "product_line_key", "branch_key")
MISSING_DIMENSION_KEY = f"(txn_date IS NOT NULL AND NOT {LOADABLE})"

FINGERPRINT = "xxhash64(row_hash)"
# At this limit, the broadcast table of 8-byte fingerprints is about 100 MB.
MAX_BROADCAST_FINGERPRINTS = 2_000_000


def resolve_dimension_keys(
    records: DataFrame, product_lines: DataFrame, branches: DataFrame
) -> DataFrame:
    """Add `product_line_key` and the current `branch_key`, each null if there is no match.

    If `branches` holds one snapshot per `batch_at`, each record is joined to its batch's snapshot.
    """
    batch_cols = ["batch_at"] if "batch_at" in branches.columns else []
    line_lookup = product_lines.selectExpr(
        "product_line_name AS product_line", "product_line_key"
    )
    branch_lookup = get_current_versions(BRANCH, branches, batch_cols).selectExpr(
        *batch_cols, "branch_code AS branch", "branch_key"
    )
    with_product_line = skew_safe_join(records, line_lookup, "product_line", "left")
    return skew_safe_join(
        with_product_line, branch_lookup, [*batch_cols, "branch"], "left"
    )


def get_branch_availability(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Return when each `branch` first has a current version, assuming the batches are loaded.

    A branch either has one already (`on_file`) or gets its `first_city` in batch `first_city_at`.
    """
    existing_branches = branches.selectExpr(
        "branch_code AS branch", "is_current = 1 AS on_file"
    )
    return (
        records.filter("city IS NOT NULL")
        .select("branch", "city", "batch_at")
        .distinct()
        .unionByName(existing_branches, allowMissingColumns=True)
        .groupBy("branch")
        .agg(
            *alias_exprs(
                on_file="bool_or(on_file)",
                first_city="min_by(city, batch_at)",
                first_city_at="min(batch_at)",
            )
        )
    )


def with_loadable_flag(records: DataFrame, known: DataFrame) -> DataFrame:
    """Add `loadable`: whether a record will be `LOADABLE` after its batch's dimension load.

    Also adds `branch_known`, the branch part of that check, and the first city from `known`, the
    output of `get_branch_availability`. This can run before the dimensions are written.
    """
    return skew_safe_join(records, known, "branch", "left").selectExpr(
        "* EXCEPT (on_file)",
        "coalesce(on_file OR first_city_at <= batch_at, false) AS branch_known",
        f"branch_known AND {all_not_null('txn_date', 'product_line')} AS loadable",
    )


def prefilter_by_hash(
    existing: DataFrame, records: DataFrame, record_count: int
) -> DataFrame:
    """Return a superset of the existing rows whose `row_hash` appears in `records`.

    Joining on the hash shuffles every existing row, however few records there are. For small
    inputs, the records' fingerprints are broadcast to filter the existing rows before the shuffle.
    `record_count` may be an overestimate.
    """
    if record_count > MAX_BROADCAST_FINGERPRINTS:
        return existing
    with_fingerprint = existing.selectExpr("*", f"{FINGERPRINT} AS fingerprint")
    return filter_by_fingerprint(with_fingerprint, records, record_count).drop(
        "fingerprint"
    )


def filter_by_fingerprint(
    rows: DataFrame, records: DataFrame, record_count: int
) -> DataFrame:
    """Semi-join `rows` on `fingerprint` to `records`, which has at most `record_count` rows."""
    fingerprints = records.selectExpr(f"{FINGERPRINT} AS fingerprint")
    if record_count <= MAX_BROADCAST_FINGERPRINTS:
        fingerprints = broadcast(fingerprints)
    return rows.join(fingerprints, "fingerprint", "left_semi")


def exclude_known_hashes(
    records: DataFrame, known: DataFrame, record_count: int
) -> DataFrame:
    """Drop records whose `row_hash` is in `known`. Expects at most `record_count` input records."""
    return records.join(
        prefilter_by_hash(known, records, record_count), "row_hash", "left_anti"
    )


def assign_sales_keys(sales: DataFrame, existing: DataFrame) -> DataFrame:
    """Add `loaded_at` and a `sales_key` that continues from the existing facts in batch order."""
    with_keys = assign_keys(
        sales, "sales_key", after=existing, batch="batch_at", identity="row_hash"
    )
    return with_keys.selectExpr("*", "batch_at AS loaded_at")
