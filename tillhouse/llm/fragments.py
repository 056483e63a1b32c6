"""Cache tokenization so each distinct word is tokenized once per worker, not once per occurrence.

Tokenizers pre-tokenize text with a regex, and no token crosses the resulting boundaries. Some of
those boundaries can be detected from two adjacent bytes. Splitting there yields *fragments*, mostly
single words, whose concatenated tokens are identical to the tokens of the full text.
"""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import to_string_array, make_byte_mask, from_string_array

# Pre-tokenizer patterns that are safe to fragment: one keeps leading spaces, one drops whitespace.
BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

MAX_REMEMBERED = 1 << 20
# Every lookup scans the whole cache, so use larger slices than other steps to amortize the cost.
CACHE_SLICE_SIZE = 1 << 22

_PUNCTUATION = b".,;:!?"
_CUT_BEFORE = make_byte_mask(b" \n" + _PUNCTUATION)
_LETTER = make_byte_mask(ascii_letters.encode())
_VISIBLE = make_byte_mask(range(0x21, 0x7F))
# Leading bytes of characters that are neither whitespace nor the "<" of a special token.
WORD_START_MASK = (_VISIBLE | make_byte_mask(range(0xC3, 0xF5))) & ~make_byte_mask(
    b"<\xe1\xe2\xe3"
)


def split_fragments(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into a flat array of fragments and return it with per-text offsets.

    Splits occur before a space that precedes a word, before punctuation that follows an ASCII
    letter, and before a line feed that follows a visible ASCII character.
    """
    data, offsets = from_string_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    candidates = np.flatnonzero(_CUT_BEFORE[data[:-1]])
    current_bytes = data[candidates]
    prev_bytes = data[candidates - 1]
    is_boundary[candidates] |= np.where(
        current_bytes == ord(" "),
        WORD_START_MASK[data[candidates + 1]] & ~is_boundary[candidates + 1],
        np.where(current_bytes == ord("\n"), _VISIBLE[prev_bytes], _LETTER[prev_bytes]),
    )
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


class FragmentCache:
    """Applies `compute` to text fragments and caches the results with LFU eviction.

    If `can_cut` is false, each text is treated as a single fragment and nothing is cached.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], can_cut: bool):
        self._compute, self._can_cut = compute, can_cut
        self._known = pa.array([], pa.string())
        self._results = compute([])
        self._uses = np.zeros(0, np.int64)

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for each fragment, along with per-text offsets into the results."""
        if not self._can_cut:
            return self._compute(texts.fill_null("").to_pylist()), np.arange(
                len(texts) + 1
            )
        fragments, offsets = split_fragments(texts)
        encoded = fragments.dictionary_encode()
        # Probe the batch dictionary with the cache keys, so the smaller side is the one hashed.
        matches = pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        computed = self._compute(misses.to_numpy(zero_copy_only=False).tolist())

        self._known = pa.concat_arrays([self._known, misses])
        self._results = pa.concat_arrays([self._results, computed])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        results = self._results.take(cache_indices).take(encoded.indices)
        self._forget_rare()
        return results, offsets

    def _forget_rare(self) -> None:
        while (
            len(self._known) > MAX_REMEMBERED
            or self._known.nbytes > 32 * MAX_REMEMBERED
        ):
            retained = np.argsort(-self._uses, kind="stable")[
                : 3 * len(self._known) // 4
            ]
            self._known, self._results = self._known.take(retained), self._results.take(
                retained
            )
            self._uses = self._uses[retained]
