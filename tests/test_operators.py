"""Tests comparing the generic operators with brute-force implementations."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tillhouse.functions.amounts import amount_struct
from tillhouse.operators.components import connected_components
from tillhouse.operators.keys import assign_keys
from tillhouse.operators.ordered import (
    compute_exact_medians,
    with_previous_value,
    with_running_totals,
)
from tillhouse.sources.scratch import Scratch

LEVELS = [["shop"], ["day"], ["block"]]


@pytest.fixture(scope="module")
def events(spark):
    """Return rows skewed toward one shop, as both a sorted list and a shuffled DataFrame."""
    rng = random.Random(4)
    rows = sorted(
        (rng.choice("AAAABC"), rng.randrange(4), key // 16, key, rng.randint(-9, 9))
        for key in range(-150, 150)
    )
    table = pa.table(list(zip(*rows)), names=["shop", "day", "block", "key", "value"])
    return rows, spark.createDataFrame(table).repartition(7)


def test_running_totals_carry_across_blocks(events):
    rows, shuffled_df = events
    running_totals, expected = Counter(), []
    for row in rows:
        running_totals[row[0]] += row[-1]
        expected.append((*row, running_totals[row[0]]))
    assert (
        collect_sorted_rows(
            with_running_totals(shuffled_df, LEVELS, ["key"], {"total": "value"})
        )
        == expected
    )


def test_previous_values_carry_across_blocks(events):
    rows, shuffled_df = events
    previous_by_shop, expected = {}, []
    for row in rows:
        expected.append((*row, previous_by_shop.get(row[0])))
        previous_by_shop[row[0]] = row[-1]
    assert (
        collect_sorted_rows(
            with_previous_value(shuffled_df, LEVELS, ["key"], "value", "before")
        )
        == expected
    )


def test_medians_of_odd_even_and_tied_groups(spark):
    rng = random.Random(5)
    groups = {
        size: [Decimal(rng.randint(-12, 12)) / 4 for _ in range(size)]
        for size in range(1, 40)
    }
    counts = [
        (g, value, n)
        for g, values in groups.items()
        for value, n in Counter(values).items()
    ]
    counts_df = spark.createDataFrame(
        pa.table(list(zip(*counts)), names=["g", "value", "n"])
    )
    counts_df = counts_df.selectExpr("g", f"{amount_struct('value')} AS value", "n")
    assert collect_sorted_rows(compute_exact_medians(counts_df, "g", "value", "n")) == [
        (size, statistics.median(values)) for size, values in groups.items()
    ]


def test_surrogate_keys_are_contiguous_batch_ordered_and_independent_of_partitioning(
    spark,
):
    df = spark.range(500).selectExpr("id AS name", "id % 3 AS day")
    existing_df = spark.range(38, 42).toDF("key")

    def assign_and_collect(num_partitions, max_rows):
        options = {"batch": "day", "identity": "name", "at_most": max_rows}
        keyed_df = assign_keys(
            df.repartition(num_partitions), "key", after=existing_df, **options
        )
        return collect_sorted_rows(keyed_df, "key", "day", "name")

    keyed_rows = assign_and_collect(7, None)
    assert [key for key, _, _ in keyed_rows] == list(range(42, 542))
    assert [day for _, day, _ in keyed_rows] == sorted(day for _, day, _ in keyed_rows)
    assert assign_and_collect(2, 500) == keyed_rows


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(150, leaf) for leaf in range(100, 151)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))

    table = pa.table(list(zip(*edges)), names=["node", "other"])
    with Scratch(spark) as scratch:
        actual = collect_sorted_rows(
            connected_components(spark.createDataFrame(table), scratch.materialize)
        )
    assert actual == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
