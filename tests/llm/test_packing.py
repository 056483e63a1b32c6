import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_corpus_df, encode_with_reference, make_edge_case_rows
from tillhouse.llm import packing
from tillhouse.llm.packing import (
    assemble_sequences,
    balance,
    pack_documents,
    piece_cost,
)
from tillhouse.llm.tokenizing import resolve_tokenizer_path

VOCABULARY = "byte_bpe_50k.json"


@pytest.mark.parametrize("seed", range(5))
def test_balance_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    capacity = 64
    hidden_size = 1
    sizes = [int(rng.lognormvariate(2.5 + seed / 4, 1)) + 1 for _ in range(200)]
    num_sequences = -(-sum(sizes) // capacity)
    used = [0] * num_sequences
    costs = [0] * num_sequences
    remaining = list(sizes)
    for document, start, length, sequence, offset in balance(
        sizes, capacity, hidden_size
    ).tolist():
        assert remaining[document] == max(remaining) == sizes[document] - start
        assert offset == used[sequence]
        if candidates := [
            n for n in range(num_sequences) if used[n] + remaining[document] <= capacity
        ]:
            assert length == remaining[document] and sequence == min(
                candidates, key=costs.__getitem__
            )
        else:
            assert length == capacity - offset == capacity - min(used)
        used[sequence] += length
        costs[sequence] += piece_cost(length, hidden_size)
        remaining[document] -= length
    assert not any(remaining) and max(used) <= capacity


def test_attention_cost_can_outweigh_token_count():
    def assign_sequences(hidden_size: int) -> list[int]:
        return balance([60, 32, 31, 5], 100, hidden_size)[:, 3].tolist()

    assert assign_sequences(hidden_size=1) == [0, 1, 1, 1]
    assert assign_sequences(hidden_size=10**6) == [0, 1, 1, 0]


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_SEQUENCES", 4)
    rows, capacity = make_edge_case_rows(), 96
    packed_df = pack_documents(
        make_corpus_df(spark, rows), resolve_tokenizer_path(VOCABULARY), 1, capacity
    )
    pieces = packed_df.collect()
    assert Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(piece.ids)
    ) == Counter(
        (doc_id, len(ids) + 1, n, token)
        for (doc_id, _), ids in zip(
            rows, encode_with_reference(VOCABULARY, [text for _, text in rows])
        )
        for n, token in enumerate(ids + [1])
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, -1, capacity).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[piece.offset :][: piece.length]
            == piece.ids
        )
    for _, ids, lengths in sequences.values():
        assert np.count_nonzero(np.array(ids) >= 0) == sum(lengths)
        assert len(ids) == (sum(lengths) if sum(lengths).bit_count() == 1 else capacity)
