"""Encode, decode and edit documents using a byte-level BPE rank file, without a shuffle."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, greatest, lit, transform, when

from tillhouse.llm.arrays import to_list_array, from_list_array, slice_batches
from tillhouse.llm.corpus import doc_id, text_or_empty
from tillhouse.llm.fragments import BYTE_PATTERN, CACHE_SLICE_SIZE, FragmentCache
from tillhouse.llm.prefix_bpe import PrefixBpe
from tillhouse.llm.workers import WorkerSingleton

_IDS_ARROW_TYPE = pa.list_(pa.int32())
_LISTS_PER_BATCH = 512


def encode_documents(
    documents: DataFrame, bpe: PrefixBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row without special tokens, returning `doc_id` and `ids`.

    Null or empty text yields no tokens. `round_trip` adds `decoded`, the bytes those tokens decode
    to, in the same pass. Rows with a null or duplicate `doc_id` are encoded normally, other columns
    are ignored, and empty input returns no rows.
    """

    def encode_fragments(fragments: list[str]) -> pa.Array:
        id_batches = batched(map(bpe.encode, fragments), _LISTS_PER_BATCH)
        return pa.chunked_array(
            [pa.array(batch, _IDS_ARROW_TYPE) for batch in id_batches], _IDS_ARROW_TYPE
        ).combine_chunks()

    def build_worker_state() -> tuple[FragmentCache, pa.Array]:
        cache = FragmentCache(encode_fragments, can_cut=bpe.pattern == BYTE_PATTERN)
        return cache, pa.array(bpe.tokens, pa.binary())

    worker_state = WorkerSingleton(documents.sparkSession, build_worker_state)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, vocabulary = worker_state.get()
        for batch in slice_batches(batches, size=CACHE_SLICE_SIZE):
            encoded, fragment_offsets = cache.apply(batch["text"])
            ids, id_offsets = from_list_array(encoded)
            id_lists = to_list_array(ids, id_offsets[fragment_offsets])
            decoded = {"decoded": _decode(id_lists, vocabulary)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, **decoded}
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return documents.select(doc_id(), text_or_empty()).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, bpe: PrefixBpe) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `decoded` bytes, which may contain partial characters.

    A null list is treated as empty. A list containing a null or unknown token ID decodes to null.
    """
    tokens = [*bpe.tokens, None]
    unknown_id = len(bpe.tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(tokens, pa.binary())
        for batch in slice_batches(batches, "ids"):
            decoded = _decode(batch["ids"], vocabulary)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = transform(
        "ids", lambda x: when(x.between(0, unknown_id), x).otherwise(unknown_id)
    )
    return encoded.select(doc_id(), ids.alias("ids")).mapInArrow(
        decode, "doc_id bigint, decoded binary"
    )


def edit_documents(edits: DataFrame, bpe: PrefixBpe) -> DataFrame:
    """Apply one text edit per row to the stored `ids`; return `doc_id` and the updated `ids`.

    The byte range [`start`, `end`) is replaced with `inserted`. Both offsets must be on character
    boundaries. A null `start` appends, a null `end` deletes nothing, and other nulls are treated
    as empty.
    """

    def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            edited = (
                bpe.edit(*(scalar.as_py() for scalar in row))
                for row in zip(*batch.columns[1:])
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(edited, _IDS_ARROW_TYPE)}
            )

    start = greatest(coalesce("start", lit(2**62)), lit(0))
    return edits.select(
        doc_id(),
        coalesce("ids", array()).alias("ids"),
        start.alias("start"),
        greatest("end", start).alias("end"),
        coalesce("inserted", lit("")).alias("inserted"),
    ).mapInArrow(apply_edits, "doc_id bigint, ids array<int>")


def _decode(id_lists: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    ids, offsets = from_list_array(id_lists)
    return pc.binary_join(to_list_array(vocabulary.take(ids), offsets), b"")
