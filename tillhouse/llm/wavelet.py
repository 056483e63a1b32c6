"""The wavelet matrix of Claude, Navarro and Ordóñez (2015), over a sequence of token ids.

Each plane holds one bit of every token's code, most significant first, and the tokens are stably
sorted by that bit before the next plane is built. Counting set bits (*rank*) maps a position down
through the planes, and finding the n-th set bit (*select*) maps it back up.
"""

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8


class BitPlane:
    """A packed bit vector with a cumulative count per block for fast rank and select."""

    def __init__(self, packed: np.ndarray):
        self._blocks = packed.reshape(-1, _BLOCK_BYTES)
        ones = lengths_to_offsets(
            np.bitwise_count(self._blocks.view(np.uint64)).sum(axis=1)
        )
        self._before = (np.arange(len(ones)) * BLOCK_BITS - ones, ones)

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks.ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        prefix_mask = np.arange(BLOCK_BITS) < bit_offset[:, None]
        return self._before[1][block] + np.count_nonzero(
            self._unpack(block) & prefix_mask, axis=1
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based `ranks`."""
        block_ranks = self._before[bit]
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        counts = np.cumsum(self._unpack(block) == bit, axis=1, dtype=np.int16)
        return block * BLOCK_BITS + np.argmax(
            counts > (ranks - block_ranks[block])[:, None], axis=1
        )

    def _unpack(self, blocks: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._blocks[blocks], axis=1, bitorder="little")


class WaveletMatrix:
    """A sequence of `size` tokens stored as bit planes, each encoded as its index in `alphabet`."""

    def __init__(self, size: int, alphabet: np.ndarray, planes: bytes):
        self.size = size
        self.alphabet = alphabet
        self.planes = planes
        self._packed = np.frombuffer(planes, np.uint8).reshape(-1, _plane_bytes(size))
        self._levels = [BitPlane(packed) for packed in self._packed]
        self._zeros = [
            size - int(level.rank(np.array([size]))[0]) for level in self._levels
        ]

    @classmethod
    def build(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from token ids.

        Frequent tokens get low codes, which keeps the upper planes sparse and compressible.
        """
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(np.int32)
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[token_ids], []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = codes & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little").tobytes()
            planes.append(packed.ljust(_plane_bytes(len(token_ids)), b"\0"))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(token_ids), alphabet, b"".join(planes))

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, (packed, zeros) in enumerate(
            zip(self._packed[::-1], self._zeros[::-1])
        ):
            bits = np.unpackbits(packed, count=self.size, bitorder="little").view(bool)
            unsorted = np.empty_like(codes)
            unsorted[np.flatnonzero(~bits)] = codes[:zeros]
            unsorted[np.flatnonzero(bits)] = codes[zeros:] | (1 << shift)
            codes = unsorted
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(positions), np.int64)
        for level, zeros in zip(self._levels, self._zeros):
            bits = level.bits(positions)
            ones = level.rank(positions)
            codes = 2 * codes + bits
            positions = np.where(bits, zeros + ones, positions - ones)
        return self.alphabet[codes]

    def count(self, token: int, start: int, end: int) -> int:
        """Count the occurrences of `token` in the range [`start`, `end`)."""
        if token not in self.alphabet or start >= end:
            return 0
        low, high = self._descend(token, np.clip([start, end], 0, self.size))
        return int(high - low)

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `token` with the given zero-based `ranks`."""
        positions = self._descend(token, np.array([0])) + ranks
        for level, zeros, bit in reversed(self._path(token)):
            positions = level.select(bit, positions - bit * zeros)
        return positions

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for level, zeros, bit in self._path(token):
            ones = level.rank(positions)
            positions = zeros + ones if bit else positions - ones
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int, int]]:
        code = int(np.flatnonzero(self.alphabet == token)[0])
        bits = [code >> shift & 1 for shift in reversed(range(len(self._levels)))]
        return list(zip(self._levels, self._zeros, bits))


def _plane_bytes(size: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks so that rank at `size` is valid."""
    return (size // BLOCK_BITS + 1) * _BLOCK_BYTES
