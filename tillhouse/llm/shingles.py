"""Vectorized computation of word shingle sets for a batch of texts.

ASCII letters are lowercased first. A text shorter than the shingle length produces a single
shingle of all its words, and a text with no words produces none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import from_string_array, lengths_to_offsets
from tillhouse.llm.words import Words, hash_ngrams, find_ngram_starts, split_words


def hash_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    words = _split_lowercase_words(texts)
    hashes, starts, counts = _pad_short_texts(words.hashes(), words.offsets, length)
    return _deduplicate_per_row(hash_ngrams(hashes, length)[starts], counts)


def encode_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted, dense, collision-free integer ids."""
    words = _split_lowercase_words(texts)
    codes = words.strings().dictionary_encode().indices.to_numpy() + 1
    codes, starts, counts = _pad_short_texts(codes, words.offsets, length)
    shingle_ids = np.zeros(len(starts), np.int64)
    for i in range(length):
        _, shingle_ids = np.unique(
            shingle_ids << 32 | codes[starts + i], return_inverse=True
        )
    return _deduplicate_per_row(shingle_ids, counts)


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(*from_string_array(pc.ascii_lower(texts)))


def _pad_short_texts(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts and return the words, shingle starts and shingle count per text."""
    sizes = np.diff(offsets)
    padding = np.where(sizes > 0, np.maximum(length - sizes, 0), 0)
    padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
    return padded, *find_ngram_starts(lengths_to_offsets(sizes + padding), length)


def _deduplicate_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
