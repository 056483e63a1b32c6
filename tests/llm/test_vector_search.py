from math import inf, nan

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.kd_tree import InnerProduct, KdTree, NegativeSquaredDistance
from tillhouse.llm.vector_search import tile_counts, search_top_k


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return df.selectExpr(
        "*", "'mine' AS score", "0 AS rank", "0 AS shard", "0 AS floor"
    )


@pytest.mark.parametrize("metric", [InnerProduct, NegativeSquaredDistance])
def test_search_across_shards_and_blocks_matches_brute_force_including_ties(
    spark, metric
):
    points = np.random.default_rng(3).integers(-4, 5, size=(1500, 3)).astype(float)
    points[::3] = points[0]
    expected = []
    for query_id in range(0, 1500, 20):
        products = points @ points[query_id]
        distances = ((points - points[query_id]) ** 2).sum(axis=1)
        scores = products if metric is InnerProduct else -distances
        neighbor_ids = sorted(
            set(range(1500)) - {query_id}, key=lambda n: (-scores[n], n)
        )[:7]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(neighbor_ids, 1)
        ]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    result_df = search_top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        7,
        metric,
        shard_rows=400,
        block_rows=30,
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize(
    ("rows", "width", "expected"),
    [(0, 8, (1, 1)), (70_000, 2, (3, 2)), (2048, 64, (1, 1)), (2048, 4096, (4, 2))],
)
def test_high_dimensional_vectors_are_partitioned_into_more_tiles(
    spark, rows, width, expected
):
    vectors_df = spark.range(rows).selectExpr(
        "id", f"array_repeat(id, {width}) AS embedding"
    )
    assert (
        tile_counts(vectors_df, vectors_df.filter("id % 2 = 0"), None, None) == expected
    )


def test_search_handles_edge_case_vectors(spark, tmp_path):
    valid_rows = [(0, [1.0, -0.001]), (1, [0.5])] * 2 + [(2, []), (3, [0.0, 1.0])]
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (4, [nan]),
        (5, [-inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    make_vectors_df(spark, valid_rows + invalid_rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(jobs.kd_tree_search(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]


def test_bounding_boxes_and_score_thresholds_prune_most_comparisons():
    comparison_counts = []

    class CountingMetric(NegativeSquaredDistance):
        @staticmethod
        def scores(queries, points):
            comparison_counts.append(len(queries) * len(points))
            return NegativeSquaredDistance.scores(queries, points)

    ids = np.arange(20_000)
    points = np.random.default_rng(0).random((20_000, 2))
    tree = KdTree(ids, points, CountingMetric)
    tree.search(ids[:500], points[:500], np.full(500, -inf), 5)
    assert 0 < sum(comparison_counts) < 0.1 * 500 * 20_000
    comparison_counts.clear()
    _, scores = tree.search(ids[:500], points[:500] + 5, np.full(500, -1.0), 5)
    assert not comparison_counts and np.all(scores == -inf)
