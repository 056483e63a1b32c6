from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_corpus_df,
    collect_in_document_order,
    encode_with_reference,
    make_edge_case_rows,
)
from tillhouse.llm.token_store import TokenStore, write_token_store
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.llm.wavelet import WaveletMatrix

VOCABULARY = "word_bpe_49k.json"


@pytest.mark.parametrize(
    ("size", "symbols"),
    [(1, 1), (700, 1), (511, 2), (512, 5), (4096, 256), (150_000, 90_000)],
)
def test_wavelet_matrix_queries_match_source_sequence(size, symbols):
    rng = np.random.default_rng(size)
    ids = 3 * rng.integers(symbols, size=size)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix(size, original.alphabet, original.planes)
    positions = np.append(rng.integers(size, size=500), [0, size - 1])
    assert np.array_equal(matrix.tokens(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    assert matrix.count(1, 0, size) == 0
    for token in ids[positions[-10:]]:
        token_positions = np.flatnonzero(ids == token)
        assert matrix.count(token, size // 3, size + 9) == np.count_nonzero(
            token_positions >= size // 3
        )
        assert np.array_equal(
            matrix.select(token, np.arange(len(token_positions))), token_positions
        )


def test_store_round_trips_and_searches_encoded_documents(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    store_path = str(tmp_path / "tokens")
    write_token_store(
        docs_df,
        resolve_tokenizer_path(VOCABULARY),
        store_path,
        end_id=2,
        shard_tokens=100,
    )
    store = TokenStore(spark, store_path)

    doc_ids, texts = zip(*collect_in_document_order(docs_df))
    encoded = [ids + [2] for ids in encode_with_reference(VOCABULARY, texts)]
    starts = [0, *accumulate(map(len, encoded))]
    all_tokens = sum(encoded, [])
    expected = list(zip(doc_ids, starts, map(len, encoded), encoded))
    assert [
        tuple(row) for row in store.documents().orderBy("start").collect()
    ] == expected

    positions = range(-7, len(all_tokens) + 99, 7)
    assert (
        collect_sorted_rows(store.access(positions)) == list(enumerate(all_tokens))[::7]
    )
    tokens = sorted({2, all_tokens[-9], 60_000})
    assert collect_sorted_rows(store.count(tokens)) == [
        (token, all_tokens.count(token)) for token in tokens
    ]
    assert collect_sorted_rows(store.count([2], 50, 900)) == [
        (2, all_tokens[50:900].count(2))
    ]
    assert collect_sorted_rows(store.occurrences(all_tokens[-9])) == [
        (start + offset, doc_id, offset)
        for doc_id, start, _, ids in expected
        for offset, token in enumerate(ids)
        if token == all_tokens[-9]
    ]

    shard_files = list(Path(store_path).glob("shards/*.parquet"))
    assert len(shard_files) > 8 and {
        pq.read_metadata(file).num_rows for file in shard_files
    } == {1}
    assert max(file.stat().st_size for file in shard_files) < 1.5 * max(
        map(len, encoded)
    )


def test_existing_store_is_not_overwritten(spark, tmp_path):
    args = (
        make_corpus_df(spark, [(1, "a")]),
        resolve_tokenizer_path(VOCABULARY),
        str(tmp_path),
        2,
    )
    write_token_store(*args)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)
