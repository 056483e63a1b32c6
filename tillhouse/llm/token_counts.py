"""Token counting with a fast path for single-token words.

Vocabulary membership is not sufficient, because the merges may split the string differently. Each
vocabulary entry is therefore encoded on its own before the job starts, and only those that produce
a single token use the fast path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_offsets, slice_batches
from tillhouse.llm.corpus import doc_id, text_or_empty
from tillhouse.llm.fragments import CACHE_SLICE_SIZE, FragmentCache
from tillhouse.llm.tokenizing import (
    supports_fragment_encoding,
    load_tokenizer,
    read_tokenizer_definition,
)
from tillhouse.llm.workers import WorkerSingleton


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using a `tokenizers` file.

    No special tokens are added, and one that appears in the text counts as one token. Null or empty
    text has zero tokens. Rows with null or duplicate ids are counted normally, other columns are
    ignored, and empty input returns no rows. Requires no shuffle.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    single_tokens = find_single_token_pretokens(load_tokenizer(definition))

    def build_cache() -> FragmentCache:
        tokenizer = load_tokenizer(definition)
        return FragmentCache(
            lambda fragments: pa.array(
                count_tokens_per_text(tokenizer, single_tokens, fragments), pa.int32()
            ),
            supports_fragment_encoding(tokenizer),
        )

    cache = WorkerSingleton(documents.sparkSession, build_cache)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=CACHE_SLICE_SIZE):
            counts, offsets = cache.get().apply(batch["text"])
            totals = np.diff(lengths_to_offsets(counts.to_numpy())[offsets])
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(totals))

    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return documents.select(doc_id(), n_bytes, text_or_empty()).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that the model is verified to encode as a single token."""
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    words = {token.removesuffix(suffix) for token in tokenizer.get_vocab(False)}
    return frozenset(word for word in words if len(model.tokenize(word)) == 1)


def count_tokens_per_text(
    tokenizer: Tokenizer, single_tokens: frozenset[str], texts: list[str]
) -> list[int]:
    """Return each text's token count, skipping merges for pre-tokens in `single_tokens`."""
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize

    def count_text_tokens(text: str) -> int:
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        if pre_tokenizer is None or any(
            tok in text or tok in normalized for tok in special_tokens
        ):
            return len(tokenizer.encode(text, add_special_tokens=False))
        pieces = pre_tokenizer.pre_tokenize_str(normalized)
        return sum(
            [
                1 if piece in single_tokens else len(tokenize(piece))
                for piece, _ in pieces
            ]
        )

    return [count_text_tokens(text) for text in texts]
