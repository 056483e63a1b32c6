"""Warehouse load pipeline: check batches, write bronze, dimensions and facts, publish, validate.

When several batches are pending, each step runs as one Spark job over all of them, so stored hashes
are looked up once rather than once per batch. Output is partitioned by batch and published as one
release per batch, oldest first, and each release is validated. Readers see the same states as if
the batches had been loaded sequentially, and never see partial output from a failed load.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched, groupby

from pyspark.sql import DataFrame

from tillhouse.functions.times import from_micros, instant
from tillhouse.operators import dimensions, facts
from tillhouse.operators.batches import (
    BatchValidationResult,
    filter_accepted_records,
    collect_batch_validations,
    prepare_bronze_batch,
)
from tillhouse.operators.dimensions import BRANCH, PRODUCT_LINE
from tillhouse.operators.ordered import first_per_key
from tillhouse.plans.loading import fact_index
from tillhouse.plans.quality.suite import QualitySettings, Validation, validate_releases
from tillhouse.schema import (
    BRANCHES,
    BRONZE,
    FACTS,
    LOADED_BATCHES,
    LOADED_FILES,
    PRODUCT_LINES,
    WAREHOUSE_TABLES,
    Table,
)
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sources.months import choose_month_partitioning
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import SOURCE_BATCH, Release, StoredTable, Warehouse

logger = logging.getLogger(__name__)

# Release metadata keys: the timestamp of the latest loaded batch, and a revision that changes
# whenever facts up to that watermark change, signalling that summaries need a full refresh.
LOAD_WATERMARK = "loaded_through"
FACT_REVISION = "fact_revision"

# Larger backlogs are loaded in multiple passes to keep query plans small and retries cheap.
BATCHES_PER_PASS = 32


@dataclass(frozen=True)
class LoadSettings:
    """Load options. `quality` configures post-load validation; None disables it."""

    quality: QualitySettings | None = QualitySettings()


@dataclass(frozen=True)
class BatchOutcome:
    """Result of processing a batch: `loaded`, `refused` (invalid) or `skipped` (already loaded).

    A `late` batch is older than a previously loaded one. Its sales are loaded normally against the
    current branch versions, but it never reverts a branch to a previous city.
    """

    batch_at: datetime
    status: str
    record_count: int
    reason: str = ""
    missing_dimension: int = 0
    release: int | None = None
    validation: Validation | None = None
    late: bool = False


def create_missing_tables(warehouse: Warehouse) -> Release:
    """Publish any missing warehouse tables as empty tables and return the latest release."""
    release = warehouse.latest()
    missing_tables = [
        StoredTable(t.name, t.ddl)
        for t in WAREHOUSE_TABLES
        if t.name not in release.tables
    ]
    return release.replacing(*missing_tables).publish() if missing_tables else release


def load_batches(
    warehouse: Warehouse,
    records: DataFrame,
    settings: LoadSettings = LoadSettings(),
    source_files: DataFrame | None = None,
) -> list[BatchOutcome]:
    """Load cleaned batches, e.g. from `batches.prepare_feed_batches`. Each overwrites bronze.

    The load is idempotent: rerunning the same batches changes no table, and rerunning after a
    failure loads the remaining batches. Validation failures are reported in the outcomes and do not
    trigger a rollback. `source_files` are recorded in the loaded files table along with their batch.
    """
    base = create_missing_tables(warehouse)
    projected_df = records.selectExpr(
        *BRONZE.columns, "batch_at", "fractional_quantity"
    )
    with Scratch(warehouse.spark) as scratch:
        cleaned_df, _ = run_concurrently(
            warehouse.spark,
            partial(scratch.materialize, projected_df),
            partial(fact_index.ensure_indexed, base),
        )
        copies = {BRONZE: cleaned_df}
        if source_files is not None:
            copies[LOADED_FILES] = source_files
        return _load(warehouse, cleaned_df, settings, copies)


def load_staged(
    warehouse: Warehouse, settings: LoadSettings = LoadSettings()
) -> list[BatchOutcome]:
    """Load the batch already staged in the bronze table into the silver tables."""
    base = fact_index.ensure_indexed(create_missing_tables(warehouse))
    return _load(
        warehouse, prepare_bronze_batch(base.read(BRONZE.name)), settings, copies={}
    )


def get_load_watermark(release: Release) -> datetime | None:
    """Return the timestamp of the latest loaded batch, or None if nothing has been loaded."""
    watermark = release.notes.get(LOAD_WATERMARK)
    return datetime.fromisoformat(watermark) if watermark else None


def _load(
    warehouse: Warehouse,
    records: DataFrame,
    settings: LoadSettings,
    copies: Mapping[Table, DataFrame],
) -> list[BatchOutcome]:
    """Validate and load the batches. `copies` holds rows with a `batch_at` to write unchanged."""
    base = warehouse.latest()
    pending_batches, outcomes = _select_batches_to_load(
        collect_batch_validations(records), base
    )
    _log_outcomes(outcomes)
    watermark = get_load_watermark(base)
    for late, group in groupby(
        pending_batches, lambda batch: bool(watermark and batch.batch_at < watermark)
    ):
        for chunk in batched(group, BATCHES_PER_PASS):
            pass_outcomes = _LoadPass(warehouse.latest(), records, chunk, late).run(
                copies, settings
            )
            _log_outcomes(pass_outcomes)
            outcomes += pass_outcomes
    return sorted(outcomes, key=lambda outcome: outcome.batch_at)


def _select_batches_to_load(
    results: Sequence[BatchValidationResult], base: Release
) -> tuple[list[BatchValidationResult], list[BatchOutcome]]:
    """Return the batches to load and the outcomes of the rejected or already loaded ones."""
    loaded_batches = set()
    if LOADED_BATCHES.name in base.tables:
        entries_df = filter_accepted_records(base.read(LOADED_BATCHES.name), results)
        rows = entries_df.selectExpr(
            "unix_micros(batch_at)", "record_count", "digest"
        ).collect()
        loaded_batches = {
            (from_micros(micros), record_count, digest)
            for micros, record_count, digest in rows
        }
    pending_batches, excluded_outcomes = [], []
    for result in results:
        batch_at, record_count = result.batch_at, result.record_count
        if not result.accepted:
            excluded_outcomes.append(
                BatchOutcome(batch_at, "refused", record_count, result.reason)
            )
        elif (batch_at, record_count, result.digest) in loaded_batches:
            excluded_outcomes.append(
                BatchOutcome(batch_at, "skipped", record_count, "it was loaded before")
            )
        else:
            pending_batches.append(result)
    return pending_batches, excluded_outcomes


class _LoadPass:
    """A single pass that loads accepted batches on top of the `base` release.

    Either all of the batches are `late` or none are. They are indexed from 0, oldest first.
    """

    def __init__(
        self,
        base: Release,
        records: DataFrame,
        batches: Sequence[BatchValidationResult],
        late: bool,
    ):
        self.base = base
        self.warehouse = base.warehouse
        self.due = batches
        self.late = late
        self.records = filter_accepted_records(records, batches)
        self.record_count = sum(batch.record_count for batch in batches)
        self.times = [batch.batch_at for batch in batches]
        self._time_array = f"array({', '.join(map(instant, self.times))})"

    def run(
        self, copies: Mapping[Table, DataFrame], settings: LoadSettings
    ) -> list[BatchOutcome]:
        copies = {**copies, LOADED_BATCHES: self.batch_entries()}
        with Scratch(self.warehouse.spark) as scratch:
            (
                (sales_df, stored_hashes_df, missing_dimension_counts),
                product_lines,
                branches,
                *copied_tables,
            ) = run_concurrently(
                self.warehouse.spark,
                partial(self.find_new_sales, scratch),
                self.write_product_lines,
                self.write_branches,
                *(partial(self.write_copy, table, df) for table, df in copies.items()),
            )
            written_facts = self.write_facts(sales_df, product_lines, branches)
            new_facts = fact_index.index_new_facts(
                self.base, written_facts, stored_hashes_df, len(self.due)
            )
        releases = self.publish([*copied_tables, product_lines, branches], new_facts)

        validations = [None] * len(releases)
        if settings.quality:
            validations = validate_releases(
                releases, new_facts.duplicates, settings.quality
            )
        return [
            BatchOutcome(
                batch.batch_at,
                "loaded",
                batch.record_count,
                missing_dimension=missing_dimension_counts.get(batch_index, 0),
                release=releases[batch_index].number,
                validation=validations[batch_index],
                late=self.late,
            )
            for batch_index, batch in enumerate(self.due)
        ]

    def batch_entries(self) -> DataFrame:
        entries = [
            {
                "batch_at": batch.batch_at.isoformat(),
                "record_count": batch.record_count,
                "digest": batch.digest,
                "loaded_through": self._through(batch.batch_at),
            }
            for batch in self.due
        ]
        return create_literal_df(self.warehouse.spark, entries, LOADED_BATCHES.ddl)

    def write_copy(self, table: Table, df: DataFrame) -> StoredTable:
        df = filter_accepted_records(df, self.due).selectExpr(
            *table.columns, self._batch("batch_at")
        )
        return self.warehouse.write(table.name, df, by_batch=True)

    def write_product_lines(self) -> StoredTable:
        existing_df = self.base.read(PRODUCT_LINES.name)
        new_members_df = dimensions.build_new_members(
            PRODUCT_LINE, existing_df, self.records, self.record_count
        )
        output_df = new_members_df.selectExpr("*", self._batch("created_at"))
        return self.warehouse.write(PRODUCT_LINES.name, output_df, by_batch=True)

    def write_branches(self) -> StoredTable:
        existing_df = self.base.read(BRANCHES.name)
        states_df = dimensions.get_batch_states(BRANCH, self.records)
        if self.late:
            unmatched_df = states_df.join(
                existing_df.filter("is_current = 1"), "branch_code", "left_anti"
            )
            states_df = first_per_key(unmatched_df, ["branch_code"], ["batch_at"])
        snapshots_df = dimensions.merge_versions_per_batch(
            BRANCH, existing_df, states_df, self.times, self.record_count
        )
        output_df = snapshots_df.selectExpr(*BRANCHES.columns, self._batch("batch_at"))
        return self.warehouse.write(
            BRANCHES.name, output_df.hint("rebalance", "batch"), by_batch=True
        )

    def find_new_sales(
        self, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame, dict[int, int]]:
        """Return the records to insert as facts and the stored hashes used to deduplicate them.

        Also returns, for each batch, the number of dated records with a missing dimension.
        """
        spark = self.warehouse.spark
        base = self.base
        records = self.records
        branch_availability_df, stored_hashes_df = run_concurrently(
            spark,
            lambda: scratch.materialize(
                facts.get_branch_availability(records, base.read(BRANCHES.name))
            ),
            lambda: scratch.materialize(
                fact_index.lookup_stored_hashes(base, records, self.record_count)
            ),
        )
        flagged_df = facts.with_loadable_flag(records, branch_availability_df)
        sales_df = flagged_df.filter("loadable").join(
            stored_hashes_df, "row_hash", "left_anti"
        )
        if len(self.times) > 1:
            sales_df = first_per_key(sales_df, ["row_hash"], ["batch_at"])

        missing_dimension_df = flagged_df.filter(
            "txn_date IS NOT NULL AND NOT loadable"
        )
        sales_df, missing_per_batch = run_concurrently(
            spark,
            lambda: scratch.materialize(sales_df),
            missing_dimension_df.selectExpr(self._batch("batch_at"))
            .groupBy("batch")
            .count()
            .collect,
        )
        return sales_df, stored_hashes_df, dict(missing_per_batch)

    def write_facts(
        self, sales_df: DataFrame, product_lines: StoredTable, branches: StoredTable
    ) -> StoredTable:
        """Write new facts, resolving keys against the newly written dimensions to prevent orphans."""
        snapshots_df = self.warehouse.read(branches).selectExpr(
            "*", f"{self._time_array}[{SOURCE_BATCH}] AS batch_at"
        )
        output_df = facts.resolve_dimension_keys(
            facts.assign_sales_keys(sales_df, fact_index.read_stored_keys(self.base)),
            self.base.appending(product_lines).read(PRODUCT_LINES.name),
            snapshots_df,
        ).selectExpr(*FACTS.columns, self._batch("batch_at"))
        month_partitioning = choose_month_partitioning(
            self.record_count // len(self.times)
        )
        return self.warehouse.write(
            FACTS.name, output_df, month_partitioning, by_batch=True
        )

    def publish(
        self, written_tables: Sequence[StoredTable], new_facts: fact_index.IndexedFacts
    ) -> list[Release]:
        """Publish one release per batch, each updating all tables atomically."""
        release, releases = self.base, []
        for batch_index, batch_at in enumerate(self.times):
            notes = {LOAD_WATERMARK: self._through(batch_at)}
            if self.late or batch_at == get_load_watermark(release):
                notes[FACT_REVISION] = release.number
            for table in written_tables:
                is_snapshot = table.name in (BRONZE.name, BRANCHES.name)
                partition = table.of_batch(batch_index)
                release = (
                    release.replacing(partition)
                    if is_snapshot
                    else release.appending(partition)
                )
            release = new_facts.added_to(release, batch_index).publish(**notes)
            releases.append(release)
        return releases

    def _through(self, batch_at: datetime) -> str:
        return (get_load_watermark(self.base) if self.late else batch_at).isoformat()

    def _batch(self, time_column: str) -> str:
        return f"array_position({self._time_array}, {time_column}) - 1 AS batch"


def _log_outcomes(outcomes: Sequence[BatchOutcome]) -> None:
    for outcome in outcomes:
        batch_label = (
            f"Batch {outcome.batch_at.isoformat()} of {outcome.record_count} records"
        )
        if outcome.status == "loaded":
            logger.info("%s loaded as release %d", batch_label, outcome.release)
        else:
            logger.warning("%s %s: %s", batch_label, outcome.status, outcome.reason)
        if outcome.late:
            logger.warning("%s came late, and so moved no branch", batch_label)
        if missing_count := outcome.missing_dimension:
            logger.warning(
                "%s: %d skipped for a missing dimension", batch_label, missing_count
            )
        if outcome.validation:
            outcome.validation.report()
