"""Materialize a job's intermediate steps so that it can recover from executor loss."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import Scratch

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python keeps several copies of it in memory, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# On a mounted directory, Hadoop would write a checksum sidecar for each file and, without its
# native library, spawn a process for each. Verify Parquet's page checksums instead.
_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}
_active_writes: Counter[SparkSession] = Counter()
_applied_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


class Steps(Scratch):
    """Shared scratch storage that cleans up each step's shuffle files once it is materialized.

    Spark would otherwise keep those files until a later garbage collection, so a job would need
    enough disk space for all of its shuffles at once.
    """

    def materialize(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        location = self / uuid.uuid4().hex
        with _apply_step_settings(spark):
            df.write.options(**_WRITE_OPTIONS).parquet(location)
        return spark.read.schema(df.schema).options(**_READ_OPTIONS).parquet(location)


def materialize_until_exit(df: DataFrame) -> DataFrame:
    """Materialize a step that backs a returned DataFrame and so must be kept until process exit."""
    return Steps(df.sparkSession).materialize(df)


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `STEP_SETTINGS` while any step is being written, skipping keys set on the session.

    Concurrent jobs may see these settings, but their results are unaffected.
    """
    with _settings_lock:
        if not _active_writes[spark]:
            _applied_settings[spark] = [
                key for key in STEP_SETTINGS if spark.conf.get(key, None) is None
            ]
            for key in _applied_settings[spark]:
                spark.conf.set(key, STEP_SETTINGS[key])
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                for key in _applied_settings.pop(spark):
                    spark.conf.unset(key)
