"""Tests for warehouse releases, exports, scratch storage and SQL execution."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import ParseException

from tests.comparing import collect_sorted_rows
from tillhouse.sources.scratch import Scratch, get_checkpoint_dir
from tillhouse.sources.sql_files import run_sql, run_sql_file


def test_writes_are_invisible_until_published_and_old_releases_stay_readable(
    spark, warehouse
):
    first_release = (
        warehouse.latest()
        .appending(warehouse.write("numbers", spark.range(2)))
        .publish()
    )
    staged = warehouse.write("numbers", spark.range(2, 3))
    assert collect_sorted_rows(warehouse.latest().read("numbers")) == [(0,), (1,)]
    assert warehouse.unused_folders() == [warehouse.root / staged.folders[0]]

    first_release.appending(staged).publish(note="kept").publish()
    assert collect_sorted_rows(warehouse.latest().read("numbers")) == [(0,), (1,), (2,)]
    assert warehouse.latest().notes == {"note": "kept"}
    assert collect_sorted_rows(warehouse.release(1).read("numbers")) == [(0,), (1,)]
    assert warehouse.unused_folders() == []


def test_rewritten_partitions_are_listed_as_unused(spark, warehouse):
    partitioned = warehouse.write(
        "numbers", spark.range(2), month="'2024-0' || (id + 1)"
    )
    warehouse.root.create_text("landing/export/sales.csv", "not the warehouse's own")
    january = partitioned.touching(["2024-01"])
    rewritten = warehouse.write("numbers", spark.range(1))
    warehouse.latest().appending(partitioned).swapping(january, rewritten).publish()
    assert warehouse.unused_folders() == [warehouse.root / january.folders[0]]


def test_publish_from_stale_release_is_rejected(warehouse):
    base = warehouse.latest()
    base.publish(writer="first")
    with pytest.raises(FileExistsError):
        base.publish(writer="second")
    assert warehouse.latest().notes == {"writer": "first"}


def test_append_rejects_schema_mismatch(spark, warehouse):
    release = warehouse.latest().appending(warehouse.write("numbers", spark.range(1)))
    with pytest.raises(ValueError, match="id bigint"):
        release.appending(warehouse.write("numbers", spark.range(1).toDF("other")))


def test_export_round_trip_is_lossless(spark, warehouse):
    texts = [
        " a ",
        "a,b",
        '"',
        'a""b',
        "\\",
        'a\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "#x",
        "麺",
        "",
        None,
    ]
    amounts = [0.0, None, 1e-7, -40215733.5, 1 / 3]
    table = pa.table(
        [texts * 5, [amount for amount in amounts for _ in texts]],
        names=["text", "amount"],
    )
    df = spark.createDataFrame(table)
    assert collect_sorted_rows(
        warehouse.read(warehouse.export("export", df))
    ) == collect_sorted_rows(df)


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_df = Scratch(spark).materialize(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(2)).count() == 2
        scratch_dir = Path(scratch.uri.removeprefix("file:"))
        assert scratch_dir.parent == checkpoint_dir and scratch_dir.exists()
    assert not scratch_dir.exists()
    assert other_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_has_no_local_fallback_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_run_sql_file_accepts_comments_semicolon_and_any_filename(spark, tmp_path):
    path = tmp_path / "03.Totals & more (draft).sql"
    query = (
        "﻿-- it's; here\nSELECT 'é;{x}' AS text, count(*) FROM numbers /* ; */; -- end"
    )
    path.write_text(query, encoding="utf-8")
    assert collect_sorted_rows(
        run_sql_file(spark, str(path), {"numbers": spark.range(3)})
    ) == [("é;{x}", 3)]


def test_run_sql_rejects_ddl_and_dml(spark, tmp_path):
    target = tmp_path / "out"
    overwrite = f"INSERT OVERWRITE DIRECTORY '{target}' USING csv SELECT * FROM numbers"
    for statement in (
        "DROP VIEW numbers",
        overwrite,
        f"WITH one AS (SELECT 1) {overwrite}",
    ):
        with pytest.raises(ParseException):
            run_sql(spark, statement, {"numbers": spark.range(3)})
    assert not target.exists()
