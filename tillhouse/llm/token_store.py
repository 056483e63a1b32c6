"""Storage for a corpus's token ids that supports lookup, search and counting without decoding.

All ids form one sequence ordered by `doc_id`. Each write task handles one partition (a *part*) and
splits it into *shards* at document boundaries. A shard is a compressed, single-row Parquet file
under `shards/` that holds a wavelet matrix and its document ids and offsets. `parts/` stores the
start position of each partition.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.corpus import document_key, text_or_empty
from tillhouse.llm.tokenizing import ids_column, ids_type, broadcast_encoder
from tillhouse.llm.wavelet import WaveletMatrix
from tillhouse.operators.joins import skew_safe_join

SHARD_TOKENS = 1 << 22
_LOOKUP_BATCH_SIZE = 1 << 14
_SHARDS_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, "
    "offsets array<bigint>, alphabet array<int>, planes binary"
)
_PARTS_SCHEMA = "part int, part_start bigint"


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def write_token_store(
    documents: DataFrame,
    tokenizer_path: str,
    location: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenStore":
    """Encode every row, append `end_id`, and write the ids to `location`, which must be new.

    Null or empty text is stored as just `end_id`, and duplicate rows are kept. A shard ends with
    the document that brings it to `shard_tokens`, regardless of that document's length. Null ids
    sort first, other columns are ignored, and empty input produces an empty store.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, end_id)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for doc_ids, ids, offsets in encoder.get().runs(batches, shard_tokens):
            matrix = WaveletMatrix.build(ids)
            arrays = {
                "doc_ids": doc_ids,
                "offsets": offsets,
                "alphabet": matrix.alphabet,
            }
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "start_in_part": [start],
                    "n_tokens": [matrix.size],
                    **{
                        name: to_list_array(items, [0, len(items)])
                        for name, items in arrays.items()
                    },
                    "planes": [matrix.planes],
                }
            )
            start += matrix.size

    (
        documents.select(document_key(), text_or_empty())
        .repartitionByRange("document")
        .sortWithinPartitions("document")
        .select("document.doc_id", "text")
        .mapInArrow(build_shards, _SHARDS_SCHEMA)
        .write.options(compression="zstd", maxRecordsPerFile=1)
        .parquet(f"{location}/shards")
    )
    spark = documents.sparkSession
    (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{location}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS part_start")
        .write.parquet(f"{location}/parts")
    )
    return TokenStore(spark, location)


class TokenStore:
    """Reads the output of `write_token_store`. Positions are zero-based and corpus-wide."""

    def __init__(self, spark: SparkSession, location: str):
        shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{location}/shards")
        parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{location}/parts")
        self._shards = skew_safe_join(shards, parts, "part").selectExpr(
            "*", "part_start + start_in_part AS start", "start + n_tokens AS end"
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids`."""

        def decode_shard(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": ids_column(shard.matrix.tokens(), shard.offsets, as_bytes),
            }

        schema = (
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type(as_bytes)}"
        )
        return self._each_shard(lit(True), decode_shard, schema)

    def access(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token` at each distinct `position`, omitting out-of-range positions."""
        targets = np.unique(np.array(positions, np.int64))

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            in_shard = targets[
                (targets >= shard.start) & (targets < shard.start + shard.matrix.size)
            ]
            for chunk_start in range(0, len(in_shard), _LOOKUP_BATCH_SIZE):
                chunk = in_shard[chunk_start : chunk_start + _LOOKUP_BATCH_SIZE]
                yield {
                    "position": chunk,
                    "token": shard.matrix.access(chunk - shard.start),
                }

        predicate = _overlaps(min(positions, default=0), max(positions, default=-1) + 1)
        return self._each_shard(predicate, read_tokens, "position bigint, token int")

    def count(
        self, tokens: Sequence[int], start: int = 0, end: int = 2**63 - 1
    ) -> DataFrame:
        """Return each `token`'s `occurrences` in [start, end), or no rows if no shard overlaps."""
        targets = sorted(set(tokens))

        def count_in_shard(shard: _Shard) -> Iterator[dict]:
            local_range = start - shard.start, end - shard.start
            counts = [shard.matrix.count(token, *local_range) for token in targets]
            yield {
                "token": np.array(targets, np.int32),
                "occurrences": np.array(counts, np.int64),
            }

        counts = self._each_shard(
            _overlaps(start, end), count_in_shard, "token int, occurrences bigint"
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of the token, with its `doc_id` and `offset` in that document."""

        def search_shard(shard: _Shard) -> Iterator[dict]:
            total = shard.matrix.count(token, 0, shard.matrix.size)
            for chunk_start in range(0, total, _LOOKUP_BATCH_SIZE):
                ranks = np.arange(
                    chunk_start, min(chunk_start + _LOOKUP_BATCH_SIZE, total)
                )
                positions = shard.matrix.select(token, ranks)
                rows = np.searchsorted(shard.offsets, positions, side="right") - 1
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(rows),
                    "offset": positions - shard.offsets[rows],
                }

        return self._each_shard(
            lit(True), search_shard, "position bigint, doc_id bigint, offset bigint"
        )

    def _each_shard(
        self,
        predicate: Column,
        shard_func: Callable[[_Shard], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, offsets, alphabet, planes in zip(*batch.columns):
                    offsets = offsets.values.to_numpy()
                    size = int(offsets[-1])
                    matrix = WaveletMatrix(
                        size, alphabet.values.to_numpy(), planes.as_py()
                    )
                    shard = _Shard(start.as_py(), doc_ids.values, offsets, matrix)
                    yield from map(pa.record_batch, shard_func(shard))

        columns = "start", "doc_ids", "offsets", "alphabet", "planes"
        return (
            self._shards.filter(predicate)
            .select(*columns)
            .mapInArrow(map_shards, schema)
        )


def _overlaps(start: int, end: int) -> Column:
    return (col("start") < end) & (col("end") > start)
