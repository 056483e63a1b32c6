"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that its bytes encode to the same two tokens. So among the tokens that are suffixes of a prefix,
exactly one is compatible with the last token of the preceding bytes. Given that *last token* for
every prefix, any prefix's encoding can be recovered by backtracking, and appending bytes only
extends the table.
"""

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from math import inf
from pathlib import Path

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillhouse.llm.fragments import BYTE_PATTERN, WORD_START_MASK

MAX_STORED_PREFIXES = 1 << 19
_MAX_STORED_BYTES = 32


def read_ranks(ranks_path: str) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64 token and its id, which is also its merge rank."""
    lines = filter(None, map(bytes.split, Path(ranks_path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PrefixBpe:
    """Encodes each match of `pattern` using `ranks`, which must contain all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = BYTE_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("The ranks must hold every single byte")
        self.pattern, self._ranks = pattern, ranks
        # Unlike Python's, this regex engine agrees with tiktoken on which characters are letters.
        self._split = Split(Regex(pattern), "removed", invert=True)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._halves: dict[int, tuple[int, int]] = {}
        # Maps each suffix of a merge-reachable token to its id, or None if it is not such a token.
        self._endings: dict[bytes, int | None] = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            parts = self._merge(token, fewest=2)
            if len(parts) == 2:
                self._halves[rank] = ranks[parts[0]], ranks[parts[1]]
            if len(parts) <= 2:
                for start in range(1, len(token)):
                    self._endings.setdefault(token[start:], None)
                self._endings[token] = rank
        self._merges_ascend = all(
            max(pair) < rank for rank, pair in self._halves.items()
        )
        self._last_of: dict[bytes, int] = {}

    def encode(self, text: str) -> list[int]:
        ids = []
        for match, _ in self._split.pre_tokenize_str(text):
            piece = match.encode()
            token_id = self._ranks.get(piece)
            ids += (
                self.read_back(self.last_tokens(piece))
                if token_id is None
                else [token_id]
            )
        return ids

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join([self.tokens[token] for token in ids])

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix, resuming after the results given in `known`.

        Short prefixes are cached to avoid recomputing them for words with a common prefix.
        """
        last_ids, cache = list(known), self._last_of
        if len(cache) > MAX_STORED_PREFIXES:
            cache.clear()
        for end in range(len(last_ids) + 1, min(len(piece), _MAX_STORED_BYTES) + 1):
            token = cache.get(prefix := piece[:end])
            if token is None:
                token = cache[prefix] = self._next_last_token(piece, last_ids)
            last_ids.append(token)
        while len(last_ids) < len(piece):
            last_ids.append(self._next_last_token(piece, last_ids))
        return last_ids

    def read_back(self, last_ids: Sequence[int]) -> list[int]:
        """Recover the encoding by backtracking through the last token of each prefix."""
        ids, end = [], len(last_ids)
        while end:
            ids.append(token := last_ids[end - 1])
            end -= len(self.tokens[token])
        return ids[::-1]

    def edit(self, ids: list[int], start: int, end: int, replacement: str) -> list[int]:
        """Return the encoding after replacing the byte range [start, end) with `replacement`.

        Only the words around the edit are re-encoded. Positions past the end append to the text.
        """
        offsets = [0, *accumulate(len(self.tokens[token]) for token in ids)]
        start_idx = max(bisect_right(offsets, start) - 2, 0)
        while start_idx > 0 and not self._opens_word(ids[start_idx]):
            start_idx -= 1
        end_idx = bisect_left(offsets, end)
        while end_idx < len(ids) and not self._opens_word(ids[end_idx]):
            end_idx += 1
        original = self.decode(ids[start_idx:end_idx])
        base = offsets[start_idx]
        edited = (
            original[: start - base] + replacement.encode() + original[end - base :]
        )
        return ids[:start_idx] + self.encode(edited.decode()) + ids[end_idx:]

    def _opens_word(self, token: int) -> bool:
        """Return whether this token starts a pattern match regardless of the preceding text."""
        data = self.tokens[token]
        is_word_start = (
            len(data) > 1 and data[0] == ord(" ") and WORD_START_MASK[data[1]]
        )
        return is_word_start and self.pattern == BYTE_PATTERN

    def _next_last_token(self, piece: bytes, last_ids: list[int]) -> int:
        end = len(last_ids) + 1
        suffixes = self._endings
        candidates = []
        for start in range(end - 1, -1, -1):
            if (suffix := piece[start:end]) not in suffixes:
                break
            if (token := suffixes[suffix]) is not None:
                candidates.append((start, token))
        for start, token in candidates[:0:-1]:
            if start == 0 or self._stay_apart(last_ids[start - 1], token):
                return token
        return candidates[0][1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes the merges next to their boundary in reverse order. The pair is compatible if the
        tokens on either side of the boundary would never merge ahead of the merge just undone.
        """
        tokens = self.tokens
        ranks = self._ranks
        merge_pairs = self._halves
        if not self._merges_ascend:
            return self._merge(tokens[left] + tokens[right]) == [
                tokens[left],
                tokens[right],
            ]
        rank_limit = inf
        while ranks.get(tokens[left] + tokens[right], inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                # Rank ties go to the leftmost merge, and the boundary is to the left of this one.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _merge(self, data: bytes, fewest: int = 1) -> list[bytes]:
        """Apply standard BPE merges, lowest rank first. Used to find how a token is formed."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > fewest:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts
