"""Run streaming queries that commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.date_order import with_iso_dates
from tillhouse.plans.loading.fact_index import compact_preserving_index
from tillhouse.schema import FEED
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release, Warehouse

# Takes a micro-batch, the latest release and a scratch directory; returns the release to publish.
BatchProcessor = Callable[[DataFrame, Release, Scratch], Release]

# Each micro-batch adds small files to the tables, so compact them at this interval.
BATCHES_PER_COMPACTION = 32


def read_feed_stream(
    spark: SparkSession,
    inbox: str,
    date_formats: Sequence[str] = (),
    max_files: int | None = None,
) -> DataFrame:
    """Read the raw point-of-sale feed as a stream of Parquet files from `inbox`.

    By default each micro-batch includes all new files, so micro-batches preserve arrival order as
    long as records are written in that order. `max_files` limits the files per trigger to process
    a backlog incrementally, oldest first. This preserves order if files are written sequentially.
    """
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    feed = spark.readStream.schema(FEED.ddl).options(**options).parquet(inbox)
    return with_iso_dates(feed, date_formats)


def start(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    processor: BatchProcessor,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply `processor` to each micro-batch, resuming from the named stream's checkpoint.

    With a trigger `interval` such as '1 minute', the query runs indefinitely; otherwise it
    processes the available data and stops. After a failure, Spark replays the last micro-batch,
    which is skipped if the release shows that its batch ID was already committed.
    """
    progress_key = f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        release = warehouse.latest()
        last_committed_id = release.notes.get(progress_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint of stream {name} is older than its tables"
            )
        if batch_id > last_committed_id:
            with Scratch(warehouse.spark) as scratch:
                release = processor(batch_df, release, scratch)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                to_compact = [
                    table.name
                    for table in release.tables.values()
                    if len(table.folders) > 1
                ]
                release = compact_preserving_index(release, to_compact)
            release.publish(**{progress_key: batch_id})

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", warehouse.root / f"_streams/{name}")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
