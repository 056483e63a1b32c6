"""Test that jobs return the same rows when lost shuffle output has to be recomputed."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.comparing import collect_sorted_rows
from tillhouse.llm import jobs

SHUFFLE_JOBS = [
    jobs.exact_dedup,
    jobs.line_dedup,
    jobs.substring_dedup,
    jobs.ngram_jaccard_join,
    jobs.kd_tree_search,
    jobs.wavelet_token_store,
]


@contextmanager
def losing_map_output(spark) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering the first map output of each new shuffle."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    baseline_id = spark_context.newShuffleId()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        while not stop_event.wait(0.005):
            registered_ids = map(int, shuffle_statuses.keySet().mkString(" ").split())
            for shuffle_id in {
                shuffle_id for shuffle_id in registered_ids if shuffle_id > baseline_id
            } - lost_shuffle_ids:
                status = shuffle_statuses.get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeMapOutput(0, shuffle_server_id)
                    if status.get().findMissingPartitions().nonEmpty():
                        spark_env.mapOutputTracker().incrementEpoch()
                        lost_shuffle_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize("job", SHUFFLE_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    with losing_map_output(spark) as lost_shuffle_ids:
        recovered_rows = collect_sorted_rows(job(spark, sample_dir))
    assert lost_shuffle_ids
    assert recovered_rows == collect_sorted_rows(job(spark, sample_dir))
