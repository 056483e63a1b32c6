from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, trim, xxhash64

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tillhouse.llm import chunks
from tillhouse.llm.exact_dedup import (
    split_content_defined_chunks,
    find_exact_duplicates,
)


def generate_sentences(start_seed: int, count: int) -> str:
    return "".join(
        f"{generate_text(seed, 6)}." for seed in range(start_seed, start_seed + count)
    )


@pytest.mark.parametrize("fingerprints_clash", [False, True])
def test_duplicate_groups_match_full_text_comparison(
    spark, monkeypatch, fingerprints_clash
):
    if fingerprints_clash:
        monkeypatch.setattr(
            chunks, "fingerprint", lambda chunk: xxhash64(length(chunk) % 2)
        )
    long_text = generate_sentences(0, 200)
    texts = [
        "É x",
        "é x",
        "É X",
        "a.b",
        "a.b.",
        "b.a",
        long_text,
        long_text.replace("ka", "KA"),
        long_text + "x",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 20))
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (
                member_id,
                keep_id,
                len(ids),
                member_id == keep_id,
                sha256(text).hexdigest(),
            )
            for member_id in ids
        )
    assert (
        Counter(collect_sorted_rows(find_exact_duplicates(make_corpus_df(spark, rows))))
        == expected
    )


def test_normalization_and_survivor_are_configurable(spark):
    documents = make_corpus_df(spark, [(3, " a"), (2, "a "), (1, "A")])
    groups = find_exact_duplicates(documents, normalize=trim, survivor=F.min)
    assert collect_sorted_rows(groups, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 2)]


def test_chunking_is_lossless_bounded_and_stable_under_insertion(spark):
    original = generate_sentences(0, 600)
    texts = [original, "A new start. " + original, "🙂x" * 50_000, "." * 5000, ""]
    chunked_df = make_corpus_df(spark, list(enumerate(texts))).select(
        "doc_id", split_content_defined_chunks(col("text"))
    )
    actual = [doc_chunks for _, doc_chunks in sorted(chunked_df.collect())]
    assert ["".join(doc_chunks) for doc_chunks in actual] == texts
    assert max(len(chunk) for doc_chunks in actual for chunk in doc_chunks) <= 32_768
    assert len(actual[0]) > 20 and len(set(actual[0]) - set(actual[1])) == 1
