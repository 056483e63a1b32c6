"""Exact top-k vector search with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each block
first searches one shard. Each query's k-th score there becomes its lower bound in all other shards,
which prune bounding boxes that cannot reach it and return only the matches that do.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from tillhouse.llm.arrays import from_list_array
from tillhouse.llm.kd_tree import InnerProduct, KdTree, Metric
from tillhouse.llm.steps import Steps, materialize_until_exit

# Each shard and block holds about this many components (16 MB), regardless of vector dimension.
TILE_COMPONENTS = 1 << 21
# Minimum dimension used for sizing, to account for the per-row overhead of ids and results.
_MIN_WIDTH = 64


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: Metric = InnerProduct,
    shard_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top k vectors as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. A query never matches its own id, and ties go to the
    smaller id. Scores are doubles, exact for integers up to 2**53. Rows with a null id or vector,
    or with a null or non-finite component, are dropped. Shorter vectors are zero-padded. Duplicate
    vectors are ranked separately; queries are deduplicated, and different queries with the same id
    share a ranking. Other columns are ignored, and an empty input returns no rows.

    `shard_rows` and `block_rows` never affect the result. By default they are derived from the
    largest vector dimension, so that task memory does not grow with the number of dimensions.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search(query_df: DataFrame, vector_df: DataFrame) -> DataFrame:
        tiles = query_df.groupBy("shard", "block").cogroup(
            vector_df.groupBy("shard", "block")
        )
        return tiles.applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, metric),
            "query_id bigint, vec_id bigint, score double",
        )

    with Steps(vectors.sparkSession) as steps:
        # Duplicate rows all hash to one shard, and keeping more than k cannot change a ranking.
        vectors = steps.materialize(
            _top_k_per_key(
                _filter_valid_vectors(vectors), "vec_id, embedding", "vec_id", k
            )
        )
        queries = steps.materialize(_filter_valid_vectors(queries).distinct())
        n_shards, n_blocks = tile_counts(vectors, queries, shard_rows, block_rows)
        vectors = vectors.withColumns(
            {
                "shard": _hash_partition_id(n_shards),
                "block": _explode_partition_ids(n_blocks),
            }
        )
        queries = queries.withColumn("block", _hash_partition_id(n_blocks))
        first_shard = col("block") % n_shards
        is_first_shard = col("shard") == first_shard

        unbounded = queries.withColumns(
            {"shard": first_shard, "floor": lit(None).cast("double")}
        )
        first_pass = steps.materialize(
            search(unbounded, vectors.filter(is_first_shard))
        )
        lower_bounds = _top_k_per_query(first_pass, k).filter(col("rank") == k)
        lower_bounds = lower_bounds.selectExpr("query_id AS vec_id", "score AS floor")
        bounded = queries.join(lower_bounds, "vec_id", "left").withColumn(
            "shard", _explode_partition_ids(n_shards)
        )
        candidates = first_pass.unionByName(
            search(bounded.filter(~is_first_shard), vectors.filter(~is_first_shard))
        )
        return materialize_until_exit(
            _top_k_per_query(candidates, k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


def tile_counts(
    vectors: DataFrame,
    queries: DataFrame,
    shard_rows: int | None,
    block_rows: int | None,
) -> tuple[int, int]:
    """Return the number of vector shards and the number of query blocks."""
    (n_vectors, vector_dim), (n_queries, query_dim) = (
        df.selectExpr(
            "greatest(count(*), 1)", "coalesce(max(size(embedding)), 0)"
        ).first()
        for df in (vectors, queries)
    )
    default_rows = ceil(TILE_COMPONENTS / max(vector_dim, query_dim, _MIN_WIDTH))
    return ceil(n_vectors / (shard_rows or default_rows)), ceil(
        n_queries / (block_rows or default_rows)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    ).filter("vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))")


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return _top_k_per_key(candidates, "query_id", "score DESC, vec_id", k)


def _top_k_per_key(
    df: DataFrame, partition_by: str, order_by: str, k: int
) -> DataFrame:
    """Keep the top k rows per key. Spark also applies this limit per task before the shuffle."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank"
    )
    return df.selectExpr("*", rank_expr).filter(col("rank") <= k)


def _search_tile(block: pa.Table, shard: pa.Table, k: int, metric: Metric) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    ids = np.zeros((0, k), np.int64)
    scores = np.zeros((0, k))
    if len(block) and len(shard):
        queries, points = _to_matrices(block, shard)
        tree = KdTree(shard["vec_id"].to_numpy(), points, metric)
        lower_bounds = block["floor"].fill_null(-np.inf).to_numpy()
        ids, scores = tree.search(query_ids, queries, lower_bounds, k)
    hits = np.nonzero(scores > -np.inf)
    return pa.table(
        {"query_id": query_ids[hits[0]], "vec_id": ids[hits], "score": scores[hits]}
    )


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's embeddings to a matrix, zero-padded to a common width."""
    ragged = [from_list_array(table["embedding"].combine_chunks()) for table in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in ragged)
    matrices = [np.zeros((len(table), width)) for table in tables]
    for matrix, (values, offsets) in zip(matrices, ragged):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices
