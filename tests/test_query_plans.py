"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from tillhouse.operators import facts
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordered import first_per_key
from tillhouse.plans.analysis.branches import build_sales_ledger
from tillhouse.plans.reports.standard import REPORTS
from tillhouse.schema import BRANCHES, BRONZE, FACTS
from tillhouse.sources.tables import read_table, read_tables

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys, configure):
    """Return a function that explains a DataFrame with auto-broadcast joins and AQE disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)

    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.usefixtures("as_if_large")
class TestWithDimensionsBeyondTheSizeBound:

    def test_skewed_partition_is_split(self, spark, configure, capsys):
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
        configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
        skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
            "id", "IF(id % 3 = 0, id, 0) AS key"
        )
        lookup_df = (
            spark.range(50_000).selectExpr("id div 2 AS key").groupBy("key").count()
        )
        joined_df = skew_safe_join(skewed_df, lookup_df, "key", "left")
        assert len(joined_df.collect()) == 50_000
        joined_df.explain()
        assert "skew=true" in capsys.readouterr().out


def test_exclude_known_hashes_broadcasts_only_small_batches(spark, sample_dir, plan):
    batch_df, existing_df = read_tables(spark, sample_dir, BRONZE, FACTS)
    limit = facts.MAX_BROADCAST_FINGERPRINTS
    assert "BroadcastHashJoin" in plan(
        facts.exclude_known_hashes(batch_df, existing_df, limit)
    )
    assert "Broadcast" not in plan(
        facts.exclude_known_hashes(batch_df, existing_df, limit + 1)
    )


def test_first_per_key_deduplicates_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(
        first_per_key(read_table(spark, sample_dir, FACTS), ["row_hash"], ["sales_key"])
    )
    assert re.search(
        r"Exchange hashpartitioning\(row_hash.*\n.*WindowGroupLimit.*Partial", plan_text
    )


def test_ledger_row_level_windows_are_partitioned_by_block(spark, sample_dir, plan):
    plan_text = plan(
        build_sales_ledger(*read_tables(spark, sample_dir, FACTS, BRANCHES))
    )
    assert set(re.findall(r"windowspecdefinition\(([\w, ]*)sales_key", plan_text)) == {
        "branch_code, txn_date, block, "
    }
