"""Exact similarity self-join of documents whose word shingles meet a Jaccard threshold.

The join runs on signature trees, one bounded-size *tile* at a time. The preceding steps guarantee
that every similar pair shares a tile while pruning most other pairs:

1. Deduplication: documents with identical shingle sets collapse into a single *node*.
2. Prefix filtering: under any fixed shingle order, similar sets must have overlapping prefixes.
   Counting the prefix shingles in hash order prunes most nodes.
3. Blocking: all shingles of the remaining nodes are counted and sorted by ascending frequency, so
   boilerplate comes last. A node is assigned to the *block* of each of its prefix shingles. The
   block key is the minimum node id containing the shingle, so near-duplicates share a few blocks
   rather than hundreds.
4. Tiling: a small block is a single tile. A large block is split into parts, and each pair of parts
   forms a tile. Parts are small when that replicates few texts, and large only for many-to-many
   comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from tillhouse.functions import alias_exprs
from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    join_to_documents,
    document_key,
    text_or_empty,
)
from tillhouse.llm.groups import with_group_aggregates
from tillhouse.llm.shingles import hash_shingle_sets, encode_shingle_sets
from tillhouse.llm.signature_tree import SignatureJoin
from tillhouse.llm.steps import Steps, materialize_until_exit
from tillhouse.operators.components import connected_components

# Minimum node weight, in shingles. This bounds the number of nodes in a part.
_MIN_WEIGHT = 256
# A block's minimum part size (`grain`) fits this many copies of its largest node.
_GRAIN_NODES = 64
# Step 2 extends the prefix by one shingle per this many, so it can require as many extra matches.
_EXTRA_ONE_IN = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. `part_shingles` controls tile size and never affects results."""

    shingle_words: int = 5
    threshold: float = 0.8
    part_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the minimum id in the row's connected component. Null texts and texts without
    words match nothing. Rows with null ids are matched normally, but `component_id` is null only if
    the cluster has no other id. Duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    return _build_clusters(documents, similarity).select(
        "document.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each cluster's first document, including its duplicate rows, and add `component_id`."""
    canonical = _build_clusters(documents, similarity).filter(
        "document = first_document"
    )
    canonical = canonical.select("document", "component_id").distinct()
    return join_to_documents(documents, canonical, "component_id", "inner")


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its minimum document id. Pairs are (`set_id`, `other_set_id`,
    `similarity`) with the lower id first. The mapping is (`doc_id`, `set_id`) and omits rows
    without words. A group of n near-duplicates produces about n^2/2 pairs.
    """
    with Steps(documents.sparkSession) as steps:
        profiles, nodes = _build_nodes(documents, similarity, steps)
        edges = _find_edges(documents, nodes, similarity, steps, spanning=False)
        other_nodes = nodes.selectExpr("node AS other", "set_id AS other_set_id")
        pairs = (
            edges.distinct()
            .join(nodes, "node")
            .join(other_nodes, "other")
            .selectExpr("sort_array(array(set_id, other_set_id)) AS ids", "similarity")
            .selectExpr("ids[0] AS set_id", "ids[1] AS other_set_id", "similarity")
        )
        members = profiles.select("document.doc_id", "digest").join(nodes, "digest")
        return materialize_until_exit(pairs), materialize_until_exit(
            members.select("doc_id", "set_id")
        )


def _build_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with Steps(documents.sparkSession) as steps:
        profiles, nodes = _build_nodes(documents, similarity, steps)
        edges = _find_edges(documents, nodes, similarity, steps, spanning=True)
        labeled_nodes = nodes.join(
            connected_components(edges, steps.materialize), "node", "left"
        )
        clusters = with_group_aggregates(
            labeled_nodes.selectExpr(
                "digest", "document", "set_id", "coalesce(root, node) AS root"
            ),
            ["root"],
            "digest",
            component_id=(F.min, "set_id"),
            first_document=(F.min, "document"),
        ).select("digest", "component_id", "first_document")
        return materialize_until_exit(
            profiles.join(clusters, "digest", "left").selectExpr(
                "document",
                "n_shingles",
                "coalesce(component_id, document.doc_id) AS component_id",
                "coalesce(first_document, document) AS first_document",
            )
        )


def _build_nodes(
    documents: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return a shingle profile per row, and a node with a unique id per distinct non-empty set."""
    profiles = steps.materialize(
        documents.select(document_key(), text_or_empty()).mapInArrow(
            partial(_profile_shingle_sets, similarity),
            f"document {DOCUMENT_KEY_TYPE}, digest binary, n_shingles bigint, "
            "lowest array<bigint>, may_miss bigint",
        )
    )
    aggs = alias_exprs(
        document="min(document)", set_id="min(document.doc_id)", lowest="first(lowest)"
    )
    sets = profiles.filter("n_shingles > 0").groupBy("digest", "may_miss").agg(*aggs)
    # The ids are nondeterministic, so materialize them before use to keep them stable on retries.
    return profiles, steps.materialize(
        sets.withColumn("node", monotonically_increasing_id())
    )


def _profile_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's digest, prefix (`lowest`) and allowed prefix misses (`may_miss`)."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    for batch in slice_batches(batches):
        shingles, offsets = hash_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        min_overlap = -(-sizes * numerator // denominator)
        prefix_lengths = np.minimum(
            sizes - min_overlap + 1 + sizes // _EXTRA_ONE_IN, sizes
        )
        digests = [
            xxh3_128_digest(hashes.tobytes())
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "digest": digests,
                "n_shingles": sizes,
                "lowest": to_list_array(
                    shingles[expand_ranges(offsets[:-1], prefix_lengths)],
                    lengths_to_offsets(prefix_lengths),
                ),
                "may_miss": prefix_lengths - 1 - min_overlap // _EXTRA_ONE_IN,
            }
        )


def _find_edges(
    documents: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    steps: Steps,
    spanning: bool,
) -> DataFrame:
    """Return the similarity graph's edges as (`node`, `other`, `similarity`).

    If `spanning` is true, return only enough edges to preserve the connected components.
    """
    candidates = steps.materialize(_filter_candidates(nodes))
    texts = join_to_documents(
        documents.select("doc_id", "text"), candidates, "node", "inner"
    )
    texts = steps.materialize(texts.select("node", text_or_empty()))
    members = _assign_blocks(texts, similarity, steps)

    def join_tiles(tiles: DataFrame) -> DataFrame:
        return steps.materialize(
            tiles.join(texts, "node")
            .groupBy("block", "low", "high")
            .applyInArrow(
                lambda tile: _join_tile(tile, similarity, spanning),
                "block bigint, node bigint, other bigint, similarity double",
            )
        )

    tiles = members.filter("parts = 1").select(*_tile_columns(lit(0), lit(0)))
    large_blocks = members.filter("parts > 1")
    edge_dfs = []
    if not large_blocks.isEmpty():
        pivot_matches = large_blocks.select("block", "node").limit(0)
        if spanning:
            edge_dfs.append(join_tiles(_build_pivot_tiles(large_blocks)))
            pivot_matches = (
                edge_dfs[0]
                .selectExpr("block", "explode(array(node, other)) AS node")
                .distinct()
            )
        flagged = large_blocks.join(
            pivot_matches.withColumn("settled", lit(True)), ["block", "node"], "left"
        )
        tiles = tiles.unionByName(_build_part_tiles(flagged, similarity))
    return reduce(DataFrame.unionByName, [*edge_dfs, join_tiles(tiles)]).drop("block")


def _filter_candidates(nodes: DataFrame) -> DataFrame:
    """Keep nodes with enough prefix shingles that also appear in some other node's prefix."""
    miss_counts = (
        nodes.select("node", explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(*alias_exprs(holders="count(*)", node="min(node)"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(*alias_exprs(missed="count(*)"))
    )
    nodes_with_misses = nodes.join(miss_counts, "node", "left")
    return nodes_with_misses.filter("coalesce(missed, 0) <= may_miss").select(
        "document", "node"
    )


def _assign_blocks(
    texts: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> DataFrame:
    """Return one row per (block, node), with the block's size and pivot.

    Blocks that cannot contain an edge are dropped. A node is `remote` if it has too many unique
    shingles to match another remote node. A block's `pivot` is the node whose shingles are the
    most frequent on average.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = to_list_array(
                *hash_shingle_sets(batch["text"], similarity.shingle_words)
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    numerator, denominator = similarity.ratio.as_integer_ratio()
    node_shingles = steps.materialize(
        texts.mapInArrow(
            compute_shingles, "node bigint, shingles array<bigint>"
        ).selectExpr("*", "bigint(size(shingles)) AS size")
    ).selectExpr("node", "size", "explode(shingles) AS shingle")
    shared_shingles = steps.materialize(
        node_shingles.groupBy("shingle")
        .agg(*alias_exprs(holders="count(*)", block="min(node)"))
        .filter("holders > 1")
    )
    # Shingles are ordered by (holders, block), so a node's shingles that tie on both are grouped.
    frequency_window = "PARTITION BY node ORDER BY holders DESC, block DESC"
    members = steps.materialize(
        node_shingles.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .groupBy("node", "size", "holders", "block")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({frequency_window}) AS from_here",
            "sum(count) OVER (PARTITION BY node) AS shared",
            "sum(count * holders) OVER (PARTITION BY node) / size AS reach",
        )
        .filter(f"{denominator} * from_here >= {numerator} * size")
        .selectExpr(
            "block",
            "node",
            "reach",
            f"greatest(size, {_MIN_WEIGHT}) AS weight",
            f"{numerator + denominator} * shared < {2 * numerator} * size AS remote",
        )
        .distinct()
    )
    blocks = with_group_aggregates(
        members,
        ["block"],
        "node",
        total=(F.sum, "weight"),
        grain=(
            F.max,
            expr(f"least({_GRAIN_NODES} * weight, {similarity.part_shingles})"),
        ),
        all_remote=(F.min, "remote"),
        central=(F.max, struct("reach", "node")),
    )
    return steps.materialize(
        blocks.filter("total > weight AND NOT all_remote").selectExpr(
            "block",
            "node",
            "weight",
            "remote",
            "grain",
            "central.node AS pivot",
            "ceil(total / grain) AS parts",
        )
    )


def _tile_columns(part: Column, other_part: Column) -> list[Column]:
    """Return the columns that assign a node in `part` to the tile for (`part`, `other_part`)."""
    low = least(part, other_part).cast("bigint")
    high = greatest(part, other_part).cast("bigint")
    tile_cols = [
        low.alias("low"),
        high.alias("high"),
        (part > other_part).alias("is_high"),
    ]
    return [col("block"), col("node"), *tile_cols]


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each block's pivot, as part 0, against every part of the block."""
    pivots = members.filter("node = pivot").selectExpr(
        "*", "explode(sequence(1, parts)) AS part"
    )
    part = expr("pmod(xxhash64(node), parts) + 1")
    return pivots.select(*_tile_columns(lit(0), col("part"))).unionByName(
        members.filter("node <> pivot").select(*_tile_columns(part, lit(0)))
    )


def _build_part_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles for the pairs of parts that may contain undiscovered edges.

    A block's parts are ordered by node `kind`: remote (0), unresolved (1), then `settled` by an
    edge to the pivot (2). Remote-remote and settled-settled comparisons are skipped, so a large
    group of near-duplicates or templated pages needs no tiles. When a few other nodes must be
    compared with such a group, small parts distribute the work. The large side is replicated for
    each part of the small side, so part size grows with the square root of the small side's
    weight, capped at `part_shingles`.
    """
    classified = members.withColumn("kind", expr("IF(settled, 2, IF(remote, 0, 1))"))
    weight_aggs = {
        f"weight_{n}": (F.sum, expr(f"IF(kind = {n}, weight, 0)")) for n in range(3)
    }
    small_side_weight = "greatest(weight_1, least(weight_0, weight_2))"
    part_size = f"least(greatest(sqrt({small_side_weight}) * sqrt(grain), grain), {similarity.part_shingles})"
    remote_parts, unresolved_parts, settled_parts = (
        f"ceil({name} / {part_size})" for name in weight_aggs
    )
    part_offsets = f"array(0, {remote_parts}, {remote_parts} + {unresolved_parts}, {remote_parts} + {unresolved_parts} + {settled_parts})"
    return (
        with_group_aggregates(classified, ["block"], "node", **weight_aggs)
        .selectExpr("block", "node", "kind", f"{part_offsets} AS edges")
        .selectExpr(
            "*",
            "edges[kind] + pmod(xxhash64(node), edges[kind + 1] - edges[kind]) AS part",
            "edges[IF(kind = 0, 1, 0)] AS first_partner",
            "edges[IF(kind = 2, 2, 3)] - 1 AS last_partner",
        )
        .filter("first_partner <= last_partner")
        .selectExpr("*", "explode(sequence(first_partner, last_partner)) AS partner")
        .select(*_tile_columns(col("part"), col("partner")))
    )


def _join_tile(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    sets = encode_shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
    join = SignatureJoin(*sets, similarity.ratio)
    is_high, edges = tile["is_high"].to_numpy(), []
    if tile["low"][0] == tile["high"][0]:
        tree = join.tree(np.arange(len(tile)))
        edges = list(join.links(tree, tree, spanning))
    elif is_high.any() and not is_high.all():
        low_tree = join.tree(np.flatnonzero(~is_high))
        high_tree = join.tree(np.flatnonzero(is_high))
        edges = list(join.links(low_tree, high_tree, spanning))
    row_pairs = np.array([edge[:2] for edge in edges], np.int64).reshape(-1, 2)
    endpoints = np.sort(tile["node"].to_numpy()[row_pairs])
    return pa.table(
        {
            "block": tile["block"].take(row_pairs[:, 0]),
            "node": endpoints[:, 1],
            "other": endpoints[:, 0],
            "similarity": np.array([edge[2] for edge in edges], float),
        }
    )
