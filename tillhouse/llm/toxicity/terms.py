"""Term matching in texts. A term is a lower-case word, or a *stem* like `idiot*`."""

from collections.abc import Sequence
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import make_byte_mask, from_string_array
from tillhouse.llm.words import split_words

_PUNCTUATION_TO_SPACE = np.where(
    make_byte_mask(punctuation.encode()), ord(" "), np.arange(256)
).astype(np.uint8)
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„–—…"


class Bags(NamedTuple):
    """Bags of words, lower-cased and stripped of punctuation. `codes` index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        data, offsets = from_string_array(texts)
        words = split_words(_PUNCTUATION_TO_SPACE[data], offsets)
        encoded = words.strings().dictionary_encode()
        vocabulary = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _OTHER_PUNCTUATION)
        return cls(vocabulary, encoded.indices.to_numpy(), words.offsets)

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def find(self, vocabulary_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and code for each occurrence of a word selected by the mask."""
        positions = np.flatnonzero(vocabulary_mask[self.codes])
        return (
            np.searchsorted(self.offsets, positions, side="right") - 1,
            self.codes[positions],
        )

    def hits(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the most specific term's index for each matching word."""
        code_to_term = np.full(len(self.vocabulary), -1)
        for word_ids, term_ids in find_term_matches(self.vocabulary, terms):
            code_to_term[word_ids] = term_ids
        text_indices, codes = self.find(code_to_term >= 0)
        return text_indices, code_to_term[codes]


def find_term_matches(
    words: pa.Array, terms: Sequence[str]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return matching (word indices, term indices) by ascending stem length, whole words last."""
    stems = [term[:-1] if term.endswith("*") else None for term in terms]
    lengths = sorted({len(stem) for stem in stems if stem})
    prefix_lookups = [
        (pc.utf8_slice_codeunits(words, 0, length), stems) for length in lengths
    ]
    matches = []
    for values, value_set in [*prefix_lookups, (words, terms)]:
        term_ids = (
            pc.index_in(values, pa.array(value_set, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        matches.append((np.flatnonzero(term_ids >= 0), term_ids[term_ids >= 0]))
    return matches
