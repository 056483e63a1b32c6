import random
from collections import Counter
from functools import cache
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_corpus_df, make_edge_case_rows
from tillhouse.llm.byte_codec import decode_documents, edit_documents, encode_documents
from tillhouse.llm.fragments import BYTE_PATTERN
from tillhouse.llm.prefix_bpe import PrefixBpe, read_ranks
from tillhouse.llm.tokenizing import resolve_tokenizer_path

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
PIECES = [
    *" \n.'=0aesté語я 🙂",
    "ll",
    " the",
    "tion",
    "----",
    "aaa",
    "00",
    "ing",
    " un",
]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)


def make_encoder_pair(ranks: dict[bytes, int]) -> tuple[PrefixBpe, tiktoken.Encoding]:
    reference = tiktoken.Encoding(
        "", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return PrefixBpe(ranks), reference


@cache
def codecs(name: str = RANK_FILES[0]) -> tuple[PrefixBpe, tiktoken.Encoding]:
    return make_encoder_pair(read_ranks(resolve_tokenizer_path(name)))


@pytest.mark.parametrize("name", RANK_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(before=TEXTS, removed=TEXTS, inserted=TEXTS, after=TEXTS)
def test_encode_and_edit_match_tiktoken(name, before, removed, inserted, after):
    bpe, reference = codecs(name)
    ids = bpe.encode(before + removed + after)
    assert ids == reference.encode_ordinary(before + removed + after)
    edited_ids = bpe.edit(
        ids, len(before.encode()), len((before + removed).encode()), inserted
    )
    assert edited_ids == reference.encode_ordinary(before + inserted + after)


def test_pretokenization_matches_tiktoken_across_code_points():
    bpe, reference = codecs()
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    # The apostrophe is grouped with the "s" only after a letter, a digit or whitespace.
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert [
        text for text in texts if bpe.encode(text) != reference.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("short_first", [True, False])
@pytest.mark.parametrize("seed", range(10))
def test_vocabularies_with_ties_and_unreachable_tokens(seed, short_first):
    rng = random.Random(seed)
    tokens = rng.sample(
        [bytes(t) for n in range(2, 6) for t in product(b"ab", repeat=n)], 30
    )
    tokens = [bytes([n]) for n in range(256)] + (
        sorted(tokens, key=len) if short_first else tokens
    )
    bpe, reference = make_encoder_pair(
        {token: rank for rank, token in enumerate(tokens)}
    )
    for _ in range(100):
        text = "".join(rng.choices("ab", k=rng.randint(1, 50)))
        assert bpe.encode(text) == reference.encode_ordinary(text)


def test_last_token_table_covers_every_prefix_after_append():
    bpe, reference = codecs()
    word = b"internationalizationsandcounterrevolutionaries"
    table = bpe.last_tokens(word, known=bpe.last_tokens(word[:35]))
    for end in range(len(word) + 1):
        assert bpe.read_back(table[:end]) == reference.encode_ordinary(
            word[:end].decode()
        )


def test_edge_case_rows_round_trip(spark):
    (bpe, reference), rows = codecs(), [
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    ]
    encoded_df = encode_documents(
        make_corpus_df(spark, make_edge_case_rows()), bpe, round_trip=True
    )
    assert Counter(
        (doc_id, tuple(ids), data)
        for doc_id, ids, data in collect_sorted_rows(encoded_df)
    ) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text)), text.encode())
        for doc_id, text in rows
    )
    decoded_df = decode_documents(encoded_df, bpe)
    assert Counter(collect_sorted_rows(decoded_df)) == Counter(
        (doc_id, text.encode()) for doc_id, text in rows
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [0, 1], [0, None], [-1], [50_256], [2**31 - 1]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, ids array<int>"
    )
    decoded = [
        data
        for _, data in collect_sorted_rows(decode_documents(encoded_df, codecs()[0]))
    ]
    assert decoded == [b"", b"", b'!"', None, None, None, None]


def test_edit_documents_applies_edits_and_appends(spark):
    bpe, reference = codecs()
    ids = bpe.encode("one small step")
    edits = [
        (ids, 4, 9, "giant"),
        (ids, None, None, "ping"),
        (ids, 0, None, "d"),
        (None,) * 4,
    ]
    edited_df = edit_documents(
        spark.createDataFrame(
            [(n, *edit) for n, edit in enumerate(edits)],
            "doc_id bigint, ids array<int>, start int, end int, inserted string",
        ),
        bpe,
    )
    expected_texts = ["one giant step", "one small stepping", "done small step", ""]
    assert collect_sorted_rows(edited_df) == list(
        enumerate(map(reference.encode_ordinary, expected_texts))
    )
