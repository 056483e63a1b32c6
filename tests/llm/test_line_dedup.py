import pytest
from pyspark.sql.functions import length, split, xxhash64

from tests.llm.corpora import (
    make_corpus_df,
    collect_in_document_order,
    make_edge_case_rows,
    generate_text,
)
from tillhouse.llm import chunks
from tillhouse.llm.line_dedup import chunk_lines, remove_repeated_lines


def generate_lines(start_seed: int, count: int) -> list[str]:
    return [generate_text(seed, 5) for seed in range(start_seed, start_seed + count)]


def run_line_dedup(spark, *texts: list[str]) -> list[list[str]]:
    documents = make_corpus_df(
        spark, list(enumerate("\n".join(lines) for lines in texts))
    )
    deduplicated_df = remove_repeated_lines(documents).orderBy("doc_id")
    return [row.text.split("\n") for row in deduplicated_df.collect()]


def test_removes_interior_of_shifted_passage_and_keeps_unique_lines(spark):
    passage = generate_lines(0, 60)
    unique_lines = [
        (generate_lines(100 * n, n), generate_lines(100 * n + 50, 3))
        for n in range(1, 6)
    ]
    first_doc, *later_docs = run_line_dedup(
        spark, *(prefix + passage + suffix for prefix, suffix in unique_lines)
    )
    assert first_doc == unique_lines[0][0] + passage + unique_lines[0][1]
    for lines, (prefix, suffix) in zip(later_docs, unique_lines[1:]):
        assert [line for line in lines if line not in passage] == prefix + suffix
        assert not set(lines) & set(passage[8:-8])


def test_keeps_single_line_duplicates_and_removes_two_line_duplicates(spark):
    single_line = ["same"]
    padded_line = ["", "same", " "]
    two_lines = generate_lines(0, 2)
    texts = [
        single_line,
        single_line,
        padded_line,
        padded_line,
        two_lines,
        [line.upper() for line in two_lines],
    ]
    assert run_line_dedup(spark, *texts, two_lines) == [*texts, [""]]


@pytest.mark.parametrize("fingerprints_clash", [False, True])
def test_removes_exactly_the_previously_seen_chunks(
    spark, monkeypatch, fingerprints_clash
):
    if fingerprints_clash:
        monkeypatch.setattr(
            chunks, "fingerprint", lambda chunk: xxhash64(length(chunk) % 2)
        )
    skewed_rows = [
        (1000 + n, "\n".join(generate_lines(n, n % 3) + generate_lines(500, 12)))
        for n in range(300)
    ]
    documents = make_corpus_df(
        spark,
        [
            *make_edge_case_rows(),
            *skewed_rows,
            (50, "\n".join(generate_lines(700, 9) * 4)),
        ],
    )
    chunks_by_text = dict(
        documents.select("text", chunk_lines(split("text", "\n"), 2)).collect()
    )
    ordered_rows = collect_in_document_order(documents)
    seen_chunks = set()
    expected_by_row = {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start, end, _ in chunks_by_text[text] or []:
            if tuple(lines[start:end]) in seen_chunks:
                removed_indices.update(range(start, end))
            seen_chunks.add(tuple(lines[start:end]))
        remaining_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        expected_by_row[doc_id, text] = (
            doc_id,
            remaining_text,
            len(lines),
            len(removed_indices),
            "mine",
        )

    deduplicated_df = remove_repeated_lines(documents)[
        ["doc_id", "text", "n_lines", "n_removed", "chunk"]
    ]
    actual = [tuple(row) for row in deduplicated_df.collect()]
    assert sorted(actual, key=repr) == sorted(
        map(expected_by_row.get, ordered_rows), key=repr
    )
    assert any(doc_id == 50 and n_removed > 18 for doc_id, _, _, n_removed, _ in actual)
