"""Pack documents into full training sequences with balanced compute cost.

With intra-document attention masking, a sequence holding one long document costs more than one
holding many short ones, and each training step waits for its most expensive sequence. Documents are
therefore assigned longest first, each to the lowest-cost sequence with enough free space.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.arrays import lengths_to_offsets, expand_ranges
from tillhouse.llm.corpus import doc_id, text_or_empty
from tillhouse.llm.tokenizing import ids_column, ids_type, broadcast_encoder

POOL_SEQUENCES = 1024
_SEQUENCE_BITS = 32


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    hidden_size: int = 1024,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize every row, append `end_id`, and pack the token ids into sequences.

    Returns one row per piece: `doc_id`, `start` in the document, `length`, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, and `ids`. Sequence ids are unique but not consecutive.
    Null or empty text encodes to just `end_id`, and rows with null or duplicate ids are all packed.
    Ties go to the earlier document and the lower sequence id. Other columns are ignored, and empty
    input produces empty output.

    No shuffle is required. Each task packs pools of about `POOL_SEQUENCES` sequences, leaving less
    than one sequence of padding per pool. Rows are sorted within each partition first, so task
    retries are deterministic.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for doc_ids, token_ids, offsets in encoder.get().runs(
            batches, POOL_SEQUENCES * capacity
        ):
            sizes = np.diff(offsets)
            row, start, length, sequence, offset = balance(
                sizes.tolist(), capacity, hidden_size
            ).T
            packed_ids = token_ids[expand_ranges(offsets[row] + start, length)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(row),
                    "start": start,
                    "length": length,
                    "doc_tokens": sizes[row],
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "ids": ids_column(packed_ids, lengths_to_offsets(length), as_bytes),
                }
            )
            base_sequence_id += int(sequence.max()) + 1

    schema = (
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
        f"offset bigint, ids {ids_type(as_bytes)}"
    )
    texts = documents.select(doc_id(), text_or_empty())
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def piece_cost(length: int, hidden_size: int) -> int:
    """Estimate a transformer layer's FLOPs for a piece: 24*h^2 per token, 2*h per token pair."""
    return 24 * hidden_size**2 * length + 2 * hidden_size * length**2


def balance(sizes: list[int], capacity: int, hidden_size: int) -> np.ndarray:
    """Bin-pack documents into the minimum number of sequences, balancing compute cost.

    Returns (document, start, length, sequence, offset) rows. A document too long for any sequence
    is split: it fills the sequence with the most free space, and the remainder is requeued.
    """
    pending = [(-size, document, 0) for document, size in enumerate(sizes)]
    heapq.heapify(pending)
    # Pieces are processed longest first, so a sequence that fits one also fits any later piece.
    space_heap = [
        (-capacity, 0, sequence) for sequence in range(-(-sum(sizes) // capacity))
    ]
    cost_heap, assignments = [], []
    while pending:
        size, document, start = heapq.heappop(pending)
        size = -size
        while space_heap and (-space_heap[0][0] >= size or not cost_heap):
            free_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -free_space))
        cost, sequence, free_space = heapq.heappop(cost_heap)
        length = min(size, free_space)
        assignments.append((document, start, length, sequence, capacity - free_space))
        if length < size:
            heapq.heappush(pending, (length - size, document, start + length))
        if length < free_space:
            cost += piece_cost(length, hidden_size)
            heapq.heappush(space_heap, (length - free_space, cost, sequence))
    return np.array(assignments, np.int64).reshape(-1, 5)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with its `ids` and piece `lengths`.

    The input `ids` must be an array column. Each sequence is padded to `capacity` unless its length
    is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").cast("int").alias("size"),
    )
    pad_length = when(bit_count("size") == 1, 0).otherwise(capacity - col("size"))
    ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length))
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )
