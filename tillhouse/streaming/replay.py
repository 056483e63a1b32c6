"""Replay stored deliveries as a stream to backfill a live table or test checkpoint recovery.

The input is split into `waves` batches. The stream stops after each batch and resumes from its
checkpoint for the next.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import bulk_listing, stream_csv_files, unpack_archive
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, Warehouse
from tillhouse.streaming import raw_history, runner


def replay_feed(
    feed: DataFrame,
    warehouse: Warehouse,
    processor: runner.BatchProcessor,
    waves: int = 2,
    whole_deliveries: bool = False,
) -> Release:
    """Replay a feed through `processor`. `whole_deliveries` keeps each delivery in one batch."""
    with Scratch(warehouse.spark) as scratch:
        input_dir = scratch / "inbox"
        for batch in _split_into_batches(feed, waves, whole_deliveries):
            batch.write.mode("append").parquet(input_dir)
            stream = runner.read_feed_stream(warehouse.spark, input_dir)
            runner.start("feed_replay", stream, warehouse, processor).awaitTermination()
    return warehouse.latest()


def replay_landing(archive: DataFrame, warehouse: Warehouse, waves: int = 2) -> Release:
    """Unpack archived files in delivery order and stream them into the raw history."""
    with Scratch(warehouse.spark) as scratch, bulk_listing(warehouse.spark):
        landing = Folder(warehouse.spark, scratch / "landing")
        landing.create()
        processor = partial(raw_history.append_new_files, landing=landing.uri)
        # Defining a stream lists the entire source directory, so reuse it across restarts.
        stream = stream_csv_files(warehouse.spark, landing.uri)
        for batch in _split_into_batches(archive, waves, whole_deliveries=True):
            unpack_archive(batch, landing.uri)
            runner.start(
                "landing_replay", stream, warehouse, processor
            ).awaitTermination()
        return raw_history.ingest_unstreamable_files(warehouse, landing.uri)


def _split_into_batches(
    df: DataFrame, num_batches: int, whole_deliveries: bool
) -> list[DataFrame]:
    """Split the rows into `num_batches` consecutive batches in arrival order."""
    if num_batches == 1:
        return [df]
    quantiles = (
        f"array({', '.join(str(i / num_batches) for i in range(1, num_batches))})"
    )
    sort_keys = ["unix_micros(delivered_at)"] + (
        [] if whole_deliveries else ["record_id"]
    )
    cutoff_exprs = [f"percentile_approx({key}, {quantiles}, 100)" for key in sort_keys]
    max_micros, timestamps, *record_ids = df.selectExpr(
        f"max({sort_keys[0]})", *cutoff_exprs
    ).first()
    if max_micros is None:
        return [df]
    if whole_deliveries:
        # Reserve the last delivery for the final batch, regardless of its size.
        timestamps = [min(micros, max_micros - 1) for micros in timestamps]
    filters = [
        _build_arrival_cutoff_filter(*cutoff) for cutoff in zip(timestamps, *record_ids)
    ]
    return [
        df.filter(f"NOT ({previous_filter}) AND ({current_filter})")
        for previous_filter, current_filter in pairwise(["false", *filters, "true"])
    ]


def _build_arrival_cutoff_filter(micros: int, record_id: int | None = None) -> str:
    cutoff = f"timestamp_micros({micros})"
    if record_id is None:
        return f"delivered_at <= {cutoff}"
    return f"delivered_at < {cutoff} OR (delivered_at = {cutoff} AND record_id <= {record_id})"
