"""Encode documents inside Spark tasks using a `tokenizers` definition."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    slice_batches,
)
from tillhouse.llm.fragments import CACHE_SLICE_SIZE, WORD_PATTERN, FragmentCache
from tillhouse.llm.workers import WorkerSingleton

_FRAGMENTS_PER_CALL = 512
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOCAL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file. `directory` defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read a tokenizer file. Its contents are sent to tasks, so executors don't need the file."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_fragment_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding fragments separately is known to match encoding the full text."""
    special_tokens_intact = all(
        re.fullmatch(r"<[\w|/]+>", token.content)
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    normalizers = _get_component_settings(tokenizer.normalizer, "normalizers")
    match _get_component_settings(tokenizer.pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return special_tokens_intact and not normalizers
        case [split, {"type": "ByteLevel", "add_prefix_space": False}] if (
            split == _WORD_SPLIT
        ):
            return special_tokens_intact and all(
                step in _LOCAL_NORMALIZERS for step in normalizers
            )
    return False


def _get_component_settings(component, steps_key: str) -> list[dict]:
    if component is None:
        return []
    settings = json.loads(component.__getstate__())
    return settings.get(steps_key, [settings])


class DocumentEncoder:
    """Encodes texts as `tokenizers` does without adding special tokens, then appends `end_id`."""

    def __init__(self, definition: str, end_id: int):
        tokenizer = load_tokenizer(definition)
        self._end_id = end_id
        self._memo = FragmentCache(
            partial(_encode_fragments, tokenizer), supports_fragment_encoding(tokenizer)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded, fragment_offsets = self._memo.apply(texts)
        ids, id_offsets = from_list_array(encoded)
        offsets = id_offsets[fragment_offsets]
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return to_list_array(terminated_ids, offsets + np.arange(len(offsets)))

    def runs(
        self, batches: Iterable[pa.RecordBatch], target_tokens: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (doc_ids, ids, offsets) for consecutive documents, flushing at `target_tokens`."""
        buffer, capacity = [], target_tokens
        for batch in slice_batches(batches, size=CACHE_SLICE_SIZE):
            pending = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": self.encode(batch["text"])}
            )
            while len(pending):
                _, offsets = from_list_array(pending["ids"])
                n_rows = min(np.searchsorted(offsets, capacity), len(pending))
                buffer.append(pending[:n_rows])
                pending = pending[n_rows:]
                capacity = capacity - offsets[n_rows]
                if capacity <= 0:
                    chunk = _concat_encoded_batches(buffer)
                    buffer = []
                    capacity = target_tokens
                    yield chunk
        if buffer:
            yield _concat_encoded_batches(buffer)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> WorkerSingleton:
    """Return a handle that provides one `DocumentEncoder` per worker."""
    return WorkerSingleton(
        spark,
        partial(DocumentEncoder, read_tokenizer_definition(tokenizer_path), end_id),
    )


def _encode_fragments(tokenizer: Tokenizer, fragments: list[str]) -> pa.ListArray:
    ids = [np.zeros(0, np.int32)]
    lengths = [np.zeros(0, np.int64)]
    for chunk in batched(fragments, _FRAGMENTS_PER_CALL):
        encoded = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoded.word_ids, int), minlength=len(chunk))
        )
    return to_list_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
    )


def _concat_encoded_batches(
    batches: list[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    combined = pa.concat_batches(batches)
    return combined["doc_id"], *from_list_array(combined["ids"])


def ids_type(as_bytes: bool) -> str:
    return "binary" if as_bytes else "array<int>"


def ids_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    """Return each row's ids as an array, or as little-endian uint32 bytes for data loaders."""
    if not as_bytes:
        return to_list_array(ids, offsets)
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
