import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tillhouse.llm import jaccard_join, signature_tree
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tillhouse.llm.signature_tree import SignatureJoin


def make_shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(
    sets: list, threshold: Fraction
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(left & right) / len(left | right)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    }


def find_components(num_nodes: int, edges) -> list[frozenset]:
    components = [frozenset([node]) for node in range(num_nodes)]
    for src, dst, *_ in edges:
        if dst not in components[src]:
            for node in (merged := components[src] | components[dst]):
                components[node] = merged
    return components


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build borderline near-duplicates, sliding windows, templated pages and dissimilar texts."""
    rng, texts = random.Random(5), []
    for seed, num_copies in enumerate([70, 25, 4, 2]):
        for _ in range(num_copies):
            words = generate_text(seed, 90).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(90)] = rng.choice("xy")
            texts.append(" ".join(words))
    chain_words = generate_text(10, 400).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 4)]
    texts += [
        f"{generate_text(11, 70)} {generate_text(n, n % 14)}" for n in range(100, 140)
    ]
    texts += [
        f"{generate_text(12, 12)} {generate_text(n, 60)}" for n in range(200, 230)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(5, 0.8, 3000)], ids=str
)
def test_clusters_match_brute_force(spark, similarity):
    short_texts = [
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        "a a a a a a",
        "a a a a a a a a",
        "a a a",
    ]
    rows = (
        make_near_duplicate_rows()
        + make_edge_case_rows()
        + list(enumerate(short_texts, 30))
    )
    shingle_sets = [
        make_shingle_set(text, similarity.shingle_words) for _, text in rows
    ]
    components = find_components(
        len(rows), brute_force_similar_pairs(shingle_sets, similarity.ratio)
    )
    expected = Counter(
        (
            doc_id,
            len(shingles),
            min({rows[node][0] for node in component} - {None}, default=None),
        )
        for (doc_id, _), shingles, component in zip(rows, shingle_sets, components)
    )
    assert (
        Counter(
            collect_sorted_rows(
                cluster_near_duplicates(make_corpus_df(spark, rows), similarity)
            )
        )
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_rows()
    similarity = SimilarityConfig(4, 0.85, 3000)
    id_by_shingles = {}
    for doc_id, text in rows:
        id_by_shingles.setdefault(make_shingle_set(text, 4), doc_id)
    ids = list(id_by_shingles.values())
    edges = brute_force_similar_pairs(list(id_by_shingles), similarity.ratio)
    pairs, members = find_similar_pairs(make_corpus_df(spark, rows), similarity)
    assert collect_sorted_rows(pairs) == sorted(
        (ids[i], ids[j], jaccard) for (i, j), jaccard in edges.items()
    )
    assert collect_sorted_rows(members) == [
        (doc_id, id_by_shingles[make_shingle_set(text, 4)]) for doc_id, text in rows
    ]


def test_keeps_first_document_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [words[:17], words, words[4:], [], []]
    documents = make_corpus_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    deduplicated_df = drop_near_duplicates(documents, SimilarityConfig(1, 0.85))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "node") == [
        (0, "mine"),
        (2, "mine"),
        (3, "mine"),
        (4, "mine"),
    ]


def test_large_cluster_is_split_into_small_tiles_without_losing_connectivity(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = []
    original_join_tile = jaccard_join._join_tile
    for doc_id in range(700):
        words = generate_text(1, 60).split()
        for _ in range(rng.choice([1, 1, 1, 2])):
            words[rng.randrange(60)] = f"x{rng.randrange(400)}"
        rows.append((doc_id, " ".join(words)))

    def join_tile_with_size_check(tile, *args):
        if len(tile) > 350:
            raise ValueError(f"One tile holds {len(tile)} of 700 sets")
        return original_join_tile(tile, *args)

    monkeypatch.setattr(jaccard_join, "_join_tile", join_tile_with_size_check)
    similarity = SimilarityConfig(4, 0.85)
    edges = brute_force_similar_pairs(
        [make_shingle_set(text, 4) for _, text in rows], similarity.ratio
    )
    expected = list(enumerate(map(min, find_components(len(rows), edges))))
    clusters = cluster_near_duplicates(make_corpus_df(spark, rows), similarity)
    assert collect_sorted_rows(clusters, "doc_id", "component_id") == expected


def make_signature_join(token_sets: list[set], threshold: Fraction) -> SignatureJoin:
    tokens = np.concatenate([sorted(token_set) for token_set in token_sets])
    return SignatureJoin(
        tokens,
        lengths_to_offsets([len(token_set) for token_set in token_sets]),
        threshold,
    )


@pytest.mark.parametrize("bits_per_token", [0, 8])
def test_tree_join_finds_all_pairs_despite_bitmap_collisions(
    monkeypatch, bits_per_token
):
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", bits_per_token)
    rng, threshold = random.Random(1), Fraction(4, 5)
    base_sets = [rng.sample(range(900), rng.randint(5, 200)) for _ in range(8)]
    token_sets = [
        {token for token in rng.choice(base_sets) if rng.random() < 0.88}
        for _ in range(200)
    ]
    join = make_signature_join(token_sets, threshold)
    expected = brute_force_similar_pairs(token_sets, threshold)
    tree = join.tree(np.arange(200))
    actual = [
        (min(i, j), max(i, j)) for i, j, _ in join.links(tree, tree, spanning=False)
    ]
    assert sorted(actual) == sorted(expected)
    spanning_forest = list(join.links(tree, tree, spanning=True))
    assert find_components(200, spanning_forest) == find_components(200, expected)
    assert len(spanning_forest) == 200 - len(set(find_components(200, expected)))


def test_disjoint_trees_are_pruned_at_the_root(monkeypatch):
    token_sets = [
        set(range(n // 100 * 50, n // 100 * 50 + 40 + n % 5)) for n in range(200)
    ]
    join = make_signature_join(token_sets, Fraction(4, 5))
    monkeypatch.setattr(
        join, "_candidates", lambda *_: pytest.fail("leaves were opened")
    )
    assert not list(
        join.links(join.tree(np.arange(100)), join.tree(np.arange(100, 200)), False)
    )
