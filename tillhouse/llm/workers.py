"""Objects that are built once per Python worker rather than once per task."""

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class WorkerSingleton:
    """Broadcasts a factory for a small object (e.g. a tokenizer) and caches the result per worker.

    A worker retains a broadcast value while its tasks use it and releases it afterwards. The object
    may therefore cache work across tasks, as long as no result depends on that cache.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]
