import json
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    encode_with_reference,
    make_edge_case_rows,
    generate_text,
)
from tillhouse.llm import fragments
from tillhouse.llm.token_counts import (
    count_tokens_per_text,
    count_tokens,
    find_single_token_pretokens,
)
from tillhouse.llm.tokenizing import (
    DocumentEncoder,
    supports_fragment_encoding,
    load_tokenizer,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PIECES = [*" \n\t.,!'<1aAsΣé語 ́ \x85", "  ", "ll", " the", "<|endoftext|>"]


@cache
def encoders(name: str) -> tuple[DocumentEncoder, Tokenizer]:
    definition = read_tokenizer_definition(resolve_tokenizer_path(name))
    return DocumentEncoder(definition, end_id=2), load_tokenizer(definition)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(PIECES), max_size=30).map("".join), min_size=1
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoders(name)
    assert supports_fragment_encoding(tokenizer)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_fragment_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(fragments, "MAX_REMEMBERED", 40)
    miss_counts = Counter()

    def to_uppercase(words: list[str]) -> pa.Array:
        miss_counts.update(words)
        return pa.array([word.upper() for word in words], pa.string())

    fragment_cache = fragments.FragmentCache(to_uppercase, can_cut=True)
    for seed in range(20):
        text = f" the {generate_text(seed, 60)}"
        assert (
            "".join(fragment_cache.apply(pa.array([text]))[0].to_pylist())
            == text.upper()
        )
    assert miss_counts[" the"] == 1 < max(miss_counts.values())


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(
        read_tokenizer_definition(resolve_tokenizer_path(VOCABULARIES[0]))
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = load_tokenizer(json.dumps(definition))
    texts = EDGE_CASE_TEXTS[1:]
    assert not supports_fragment_encoding(tokenizer)
    encoded = DocumentEncoder(json.dumps(definition), end_id=2).encode(pa.array(texts))
    assert encoded.to_pylist() == [tokenizer.encode(text).ids + [2] for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = make_edge_case_rows()
    encoded = encode_with_reference(name, [text for _, text in rows])
    assert Counter(
        collect_sorted_rows(
            count_tokens(make_corpus_df(spark, rows), resolve_tokenizer_path(name))
        )
    ) == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encoded)
    )


def test_single_token_fast_path_excludes_vocabulary_entries_split_by_bpe():
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    single_token_pretokens = find_single_token_pretokens(tokenizer)
    assert single_token_pretokens == set(vocabulary) - {"abc"}
    assert count_tokens_per_text(
        tokenizer, single_token_pretokens, ["abc", "ab bc"]
    ) == [2, 2]
