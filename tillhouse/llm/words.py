"""Vectorized word splitting and n-gram hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import to_string_array, expand_ranges, find_true_runs

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Byte spans delimited by ASCII whitespace. `offsets` gives each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.StringArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = to_string_array(self.data, boundaries)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        encoded = self.strings().cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
    )
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of every n-gram, including those that cross text boundaries."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def find_ngram_starts(
    offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of n-grams within a single text, and their count per text."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    return expand_ranges(offsets[:-1], counts), counts
