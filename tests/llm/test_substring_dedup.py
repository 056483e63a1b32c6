import random

import pytest

from tests.llm.corpora import (
    make_corpus_df,
    collect_in_document_order,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tillhouse.llm import arrays
from tillhouse.llm.substring_dedup import ReferenceBlock, remove_repeated_passages


def assert_matches_brute_force(docs_df, window: int, **options):
    ordered_docs = collect_in_document_order(docs_df)
    seen = set()
    expected = {}
    for doc_id, text in dict.fromkeys(ordered_docs):
        words, removed_positions = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            if tuple(words[start : start + window]) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(tuple(words[start : start + window]))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected[doc_id, text] = (
            doc_id,
            remaining_words,
            len(words),
            len(removed_positions),
            sorted(removed_positions),
        )

    actual = []
    for row in remove_repeated_passages(docs_df, window, **options).collect():
        removed_positions = [
            pos for start, end in row.removed for pos in range(start, end)
        ]
        actual.append(
            (
                row.doc_id,
                split_on_whitespace(row.text),
                row.n_words,
                row.n_removed,
                removed_positions,
            )
        )
        assert row.document == row.anchor == "mine"
    assert sorted(actual, key=repr) == sorted(map(expected.get, ordered_docs), key=repr)
    assert 0 < sum(row[3] for row in actual) < sum(row[2] for row in actual)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(
        make_corpus_df(spark, [*make_edge_case_rows(), (50, "la " * 3000)]), 20
    )


@pytest.mark.parametrize(("window", "block_segments"), [(1, 1024), (7, 1024), (11, 16)])
def test_overlapping_repeats_from_two_word_vocabulary_match_brute_force(
    spark, monkeypatch, window, block_segments
):
    monkeypatch.setattr(arrays, "SLICE_SIZE", 500)
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)]
    assert_matches_brute_force(
        make_corpus_df(spark, rows), window, block_segments=block_segments
    )


def test_frequent_passage_is_deduplicated_across_multiple_merge_levels(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n % 30)} {generate_text(-1, 35)} {generate_text(n + 500, 9)}",
        )
        for n in range(2, 100)
    ]
    assert_matches_brute_force(make_corpus_df(spark, rows), 20, block_segments=5)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta\nb  c\n\ny "),
        (3, "a b C\n"),
        (4, None),
        (5, "z a b c"),
    ]
    deduplicated = (
        remove_repeated_passages(make_corpus_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduplicated] == [
        "a b c",
        " x\ty ",
        "a b C\n",
        None,
        "z ",
    ]


def test_factor_extends_greedily_and_checks_windows_crossing_its_end():
    block = ReferenceBlock(window=3)
    list(block.factor(b"a b c d e"))
    list(block.factor(b"d e f"))
    assert list(block.factor(b"a b c d e f g")) == [
        (0, 5, None),
        (3, 6, None),
        (4, 7, (b"e", b"f", b"g")),
    ]
