from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from tests.comparing import collect_sorted_rows
from tillhouse.llm.groups import with_group_aggregates
from tillhouse.llm.steps import Steps
from tillhouse.session import run_concurrently


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirs()
        for file in Path(str(local_dir)).rglob("shuffle_*.data")
    }


def test_step_store_cleans_up_shuffle_files_and_restores_config(spark):
    initial_conf = spark.conf.getAll
    initial_files = list_shuffle_files(spark)
    with Steps(spark) as steps:
        shuffled_df = spark.range(99).repartition(3)
        materialized_dfs = run_concurrently(
            spark, *[lambda: steps.materialize(shuffled_df)] * 3
        )
        assert [df.agg(F.sum("id")).first()[0] for df in materialized_dfs] == [4851] * 3
    assert spark.conf.getAll == initial_conf
    # Only the shuffle files from the three sum aggregations remain.
    assert (
        len(
            {
                file.name.split("_")[1]
                for file in list_shuffle_files(spark) - initial_files
            }
        )
        <= 3
    )


def test_materialized_step_detects_corruption_without_crc_files(spark):
    with Steps(spark) as steps:
        materialized_df = steps.materialize(
            spark.range(0, 5000, 1, 1).select(xxhash64("id").alias("n"))
        )
        (file,) = (Path(urlparse(uri).path) for uri in materialized_df.inputFiles())
        assert not list(file.parent.glob("*.crc"))
        # Simulate corruption by flipping one bit in the hash values, which are incompressible.
        content = bytearray(file.read_bytes())
        content[len(content) // 2] ^= 1
        file.write_bytes(content)
        with pytest.raises(Exception, match="CRC checksum verification failed"):
            materialized_df.collect()


@pytest.mark.parametrize(("own_choice", "rows_per_batch"), [(None, 4), ("10m", 10)])
def test_step_store_uses_small_arrow_batches_unless_overridden(
    spark, own_choice, rows_per_batch
):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own_choice:
        session.conf.set(conf_key, own_choice)
    texts_df = session.range(20, numPartitions=1).selectExpr(
        f"repeat(string(id % 10), {1 << 20})"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"size": [len(batch)]}) for batch in batches),
        "size long",
    )
    with Steps(session) as steps:
        assert set(collect_sorted_rows(steps.materialize(batch_sizes_df))) == {
            (rows_per_batch,)
        }
    assert session.conf.get(conf_key, None) == own_choice


def test_group_aggregates_distribute_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(20_000).selectExpr("id", "id * (id % 2) AS key")
    result_df = with_group_aggregates(
        skewed_df, ["key"], "id", size=(F.sum, lit(1)), top=(F.max, "id")
    )
    assert collect_sorted_rows(result_df, "id", "size", "top") == [
        (n, 1, n) if n % 2 else (n, 10_000, 19_998) for n in range(20_000)
    ]
    assert max(
        collect_sorted_rows(result_df.groupBy(spark_partition_id()).count(), "count")
    ) < (4000,)
