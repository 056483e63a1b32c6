"""Tests for streaming a landing folder with many small files. All files are synthetic."""

import pytest

from tests.builders import HEADER, utc_timestamp, make_csv_line, make_df
from tests.comparing import collect_sorted_rows
from tillhouse.schema import LANDING_ARCHIVE
from tillhouse.sources.landing import bulk_listing
from tillhouse.streaming.raw_history import RAW_HISTORY
from tillhouse.streaming.replay import replay_landing


@pytest.fixture
def task_limit(spark) -> int:
    return max(4 * spark.sparkContext.defaultParallelism, 32)


@pytest.fixture
def exports(task_limit, configure) -> dict[str, str]:
    """Return more export folders than the task limit, with each file filling a scan partition."""
    configure("spark.sql.files.maxPartitionBytes", "1m")
    return {
        f"export-{i:04d}/till/sales.csv": f"{HEADER}\n{make_csv_line(f'I-{i}')}"
        for i in range(3 * task_limit)
    }


@pytest.fixture
def widest_stage(spark):
    """Return a function that reports the maximum task count of any stage since the test began."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()

    def get_max_task_count() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo,
            range(first_job_id, context.dagScheduler().numTotalJobs()),
        )
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    return get_max_task_count


def assert_stored_once(release, exports) -> None:
    assert collect_sorted_rows(
        release.read(RAW_HISTORY.name), "file_path", "invoice_id"
    ) == [(path, f"I-{i}") for i, path in enumerate(exports)]


def test_replay_avoids_one_task_per_file(
    spark, warehouse, exports, task_limit, widest_stage
):
    archive_rows = [
        {"file_path": path, "file_text": text, "delivered_at": utc_timestamp(3 + i % 2)}
        for i, (path, text) in enumerate(exports.items())
    ]
    release = replay_landing(make_df(spark, LANDING_ARCHIVE, *archive_rows), warehouse)
    assert widest_stage() <= task_limit
    assert len(release.tables[RAW_HISTORY.name].folders) == 2
    assert_stored_once(release, exports)


def test_bulk_listing_restores_config_after_failure(spark, configure):
    configure("spark.sql.sources.parallelPartitionDiscovery.parallelism", "777")
    original_conf = spark.conf.getAll
    with pytest.raises(ConnectionError), bulk_listing(spark):
        assert spark.conf.getAll != original_conf
        raise ConnectionError("planned crash")
    assert spark.conf.getAll == original_conf
