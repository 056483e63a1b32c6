"""Two small index tables that let loads avoid scanning the fact table.

`fact_hashes` is the `hash_index` of the facts. `fact_tallies` holds fact counts by rule violation
and the maximum surrogate key. Loads append to both. If any other operation changes the fact table,
such as an import, a correction or a rollback, the next load rebuilds them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame

from tillhouse.operators.facts import prefilter_by_hash
from tillhouse.plans.quality.suite import count_duplicate_hashes, compute_fact_tallies
from tillhouse.schema import FACT_HASHES, FACT_TALLIES, FACTS
from tillhouse.session import run_concurrently
from tillhouse.sources.hash_index import build_index_entries, search_index
from tillhouse.sources.months import SALE_MONTH, compacted, choose_month_partitioning
from tillhouse.sources.warehouse import SOURCE_BATCH, Release, StoredTable

# Release metadata keys: a digest of the indexed fact folders, and their duplicate hash count.
INDEXED_FOLDERS = "indexed_fact_folders"
DUPLICATE_HASHES = "duplicate_hashes"


@dataclass(frozen=True)
class IndexedFacts:
    """Written facts with their index entries and tallies, all partitioned by batch.

    `duplicates` holds the table-wide duplicate hash count after each batch.
    """

    written: Sequence[StoredTable]
    duplicates: Sequence[int]

    def added_to(self, release: Release, batch_index: int) -> Release:
        for table in self.written:
            release = release.appending(table.of_batch(batch_index))
        return _mark_indexed(release).noting(
            **{DUPLICATE_HASHES: self.duplicates[batch_index]}
        )


def is_indexed(release: Release) -> bool:
    indexed_digest = release.notes.get(INDEXED_FOLDERS)
    return indexed_digest is not None and indexed_digest == _folder_digest(release)


def compact_preserving_index(release: Release, table_names: Sequence[str]) -> Release:
    """Compact the tables' small files. Rows are unchanged, so a valid index stays valid."""
    compacted_release = reduce(compacted, table_names, release)
    return (
        _mark_indexed(compacted_release) if is_indexed(release) else compacted_release
    )


def ensure_indexed(release: Release) -> Release:
    """Return the release if indexed; otherwise rebuild both index tables and publish a new one."""
    if is_indexed(release):
        return release
    warehouse = release.warehouse
    facts = release.read(FACTS.name)
    *tables, duplicate_counts = (
        *(StoredTable(t.name, t.ddl) for t in (FACT_HASHES, FACT_TALLIES)),
        {},
    )
    if release.tables[FACTS.name].folders:
        entries = build_index_entries(facts)
        *tables, duplicate_counts = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(
                FACT_HASHES.name, entries, choose_month_partitioning(facts.count())
            ),
            lambda: warehouse.write(FACT_TALLIES.name, compute_fact_tallies(facts)),
            lambda: count_duplicate_hashes(_with_state_range(facts, "0", 0)),
        )
    indexed_release = _mark_indexed(release.replacing(*tables))
    return indexed_release.publish(**{DUPLICATE_HASHES: duplicate_counts.get(0, 0)})


def lookup_stored_hashes(
    release: Release, records: DataFrame, record_count: int
) -> DataFrame:
    """Return the `row_hash` of every fact matching `records`, possibly with false positives."""
    if is_indexed(release):
        return search_index(release, FACT_HASHES.name, records, record_count)
    return prefilter_by_hash(release.read(FACTS.name), records, record_count).select(
        "row_hash"
    )


def read_stored_keys(release: Release) -> DataFrame:
    """Return rows whose `sales_key` values include the maximum stored key."""
    return release.read((FACT_TALLIES if is_indexed(release) else FACTS).name)


def index_new_facts(
    base: Release, written: StoredTable, stored_hashes: DataFrame, batch_count: int
) -> IndexedFacts:
    """Read back and index batch-partitioned facts written on top of an indexed release.

    `stored_hashes` is the `lookup_stored_hashes` result for their source records. No other stored
    fact can share a hash with the new facts.
    """
    warehouse = base.warehouse
    last_batch = batch_count - 1
    base_duplicate_count = base.notes[DUPLICATE_HASHES]
    if not written.folders:
        return IndexedFacts([], [base_duplicate_count] * batch_count)
    facts = warehouse.read(written).selectExpr("*", f"{SOURCE_BATCH} AS batch")
    entries = build_index_entries(facts, "batch")
    partitioning = SALE_MONTH if written.has_months else None
    hash_states = _with_state_range(stored_hashes, "-1", last_batch).union(
        _with_state_range(facts, "batch", last_batch)
    )
    hashes, tallies, duplicates_by_state = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(FACT_HASHES.name, entries, partitioning, by_batch=True),
        lambda: warehouse.write(
            FACT_TALLIES.name, compute_fact_tallies(facts, "batch"), by_batch=True
        ),
        lambda: count_duplicate_hashes(hash_states),
    )
    unaffected_duplicates = base_duplicate_count - duplicates_by_state.get(-1, 0)
    duplicate_counts = [
        unaffected_duplicates + duplicates_by_state.get(batch, 0)
        for batch in range(batch_count)
    ]
    return IndexedFacts([written, hashes, tallies], duplicate_counts)


def _with_state_range(
    df: DataFrame, first_state_expr: str, last_state: int
) -> DataFrame:
    return df.selectExpr(
        "row_hash", f"{first_state_expr} AS first_state", f"{last_state} AS last_state"
    )


def _mark_indexed(release: Release) -> Release:
    return release.noting(**{INDEXED_FOLDERS: _folder_digest(release)})


def _folder_digest(release: Release) -> str:
    return sha256("\n".join(release.tables[FACTS.name].folders).encode()).hexdigest()
