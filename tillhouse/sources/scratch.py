"""Scratch directories on shared storage for intermediate results that must survive executor loss."""

import atexit
import contextlib
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Scratch(Folder):
    """A uniquely named temporary directory under the cluster's checkpoint directory.

    As a context manager, it is deleted when the `with` block ends. If lazy DataFrames still need
    to read from it, use it without `with`, and it is deleted at interpreter exit instead. Nothing
    outside the directory is ever deleted.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/tillhouse-{uuid.uuid4().hex}"
        )
        self._spark = spark
        atexit.register(self._remove)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        atexit.unregister(self._remove)
        self._remove()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, so that it is computed only once.

        Unlike caching, this survives executor loss. It also gives the planner accurate size
        statistics for choosing between a broadcast join and a shuffle join.
        """
        path = self / uuid.uuid4().hex
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _remove(self) -> None:
        with contextlib.suppress(Py4JError, ConnectionError):
            self._files.delete(self._path(""), True)


def materialize(df: DataFrame) -> DataFrame:
    """Run `Scratch.materialize` in a directory that is deleted at interpreter exit."""
    return Scratch(df.sparkSession).materialize(df)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()
