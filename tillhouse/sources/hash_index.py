"""An exact index of sales row hashes, stored as a plain table of hash, fingerprint and date.

The index is partitioned by month, like the sales. A lookup scans the 8-byte fingerprints, then
reads the 64-byte hashes only for months with a match. Redelivered sales are mostly recent, so few
months are usually read, but correctness does not depend on a hash being consistent with its date.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.facts import FINGERPRINT, filter_by_fingerprint
from tillhouse.sources.months import get_sale_months, read_months
from tillhouse.sources.warehouse import Release


def build_index_entries(sales: DataFrame, *extra_columns: str) -> DataFrame:
    return sales.selectExpr(
        f"{FINGERPRINT} AS fingerprint", "row_hash", "txn_date", *extra_columns
    )


def search_index(
    release: Release, index_name: str, records: DataFrame, record_count: int
) -> DataFrame:
    """Return every indexed `row_hash` that matches `records`, with rare false positives."""
    candidates = filter_by_fingerprint(release.read(index_name), records, record_count)
    if release.tables[index_name].has_months:
        entries = read_months(release, index_name, get_sale_months(candidates))
        candidates = filter_by_fingerprint(entries, records, record_count)
    return candidates.select("row_hash")
