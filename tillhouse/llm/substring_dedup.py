"""Substring deduplication using relative Lempel-Ziv parsing.

A *window* is a sequence of `window` consecutive words. It is a duplicate if the same sequence also
starts earlier in the corpus. Text is greedily factorized against indexed reference blocks of
earlier text, and factors at least one window long become the spans to remove.

Comparing every document with every block would be quadratic, so blocks are partitioned by content.
A window's *anchor* is the minimum hash of its short word n-grams (its minimizer), and consecutive
windows with the same anchor form a *segment*. Equal windows have equal anchors, so a segment can
only match within its anchor's block, and text with a unique anchor is never parsed. Hashes are used
only for partitioning; factors are found by comparing the words themselves.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_list_array,
    to_string_array,
    from_string_array,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
    find_true_runs,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    join_to_documents,
    document_key,
    text_or_empty,
)
from tillhouse.llm.steps import Steps, materialize_until_exit
from tillhouse.llm.words import Words, hash_ngrams, find_ngram_starts, split_words

BLOCK_SEGMENTS = 1024

_LOCATION_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, part bigint, parts bigint, start bigint, end bigint"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, block_segments: int = BLOCK_SEGMENTS
) -> DataFrame:
    """Remove the words covered by duplicate windows, keeping the first occurrence.

    Words are split on ASCII whitespace and compared without normalization. A word is removed with
    its trailing whitespace, and all other text is unchanged. Adds `n_words`, `n_removed` and
    `removed`, the removed (`start`, `end`) word ranges. Null text has no words and stays null.
    Duplicate rows count as one document, null ids sort first, and empty input gives empty output.
    Other columns pass through unless they share a name with an added column.
    """

    @arrow_udf(f"text string, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}")
    def remove_spans(text: pa.Array, factors: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "factors": factors})
        return pa.concat_arrays(
            [_remove_spans(*chunk.columns) for chunk in slice_batches([batch])]
        )

    factors = find_repeated_spans(documents, window, block_segments)
    df = join_to_documents(
        documents, factors.withColumnRenamed("factors", "removed"), "removed"
    )
    # Spark would inline a deterministic UDF into a downstream filter and run it in a second worker.
    df = df.withColumn(
        "removed", remove_spans.asNondeterministic()(text_or_empty(), "removed")
    )
    result = col("removed")
    return df.withColumns(
        {
            "text": when(col("text").isNotNull(), result["text"]),
            **{name: result[name] for name in ("n_words", "n_removed", "removed")},
        }
    )


def find_repeated_spans(
    documents: DataFrame, window: int, block_segments: int
) -> DataFrame:
    """Return the `factors` (duplicate word ranges, which may overlap) of each affected `document`.

    An anchor with more than `block_segments` segments is salted into several blocks, its *parts*.
    Windows that are the first occurrence in their part are parsed again against each other, keyed
    by their own hash. Each round merges `block_segments` parts into one, until a single part
    remains. This keeps every block small enough for one task.
    """
    if window < 1 or block_segments < 2:
        raise ValueError("A window needs a word, and a block room for two segments")
    with Steps(documents.sparkSession) as store:
        segments, factor_dfs = (
            _find_shared_segments(documents, window, block_segments, store),
            [],
        )
        while not factor_dfs or not segments.isEmpty():
            parsed = store.materialize(
                segments.repartition("anchor", "part")
                .sortWithinPartitions("anchor", "part", "document", "start")
                .mapInArrow(
                    partial(_factorize_blocks, window),
                    f"{_LOCATION_SCHEMA}, words binary",
                )
            )
            factor_dfs.append(parsed.filter("words IS NULL"))
            segments = parsed.filter("words IS NOT NULL").selectExpr(
                "document",
                f"part DIV {block_segments} AS part",
                f"ceil(parts / {block_segments}) AS parts",
                "start",
                "end",
                "xxhash64(words) AS anchor",
                "words",
            )
        return materialize_until_exit(
            reduce(DataFrame.unionByName, factor_dfs)
            .groupBy("document")
            .agg(collect_list(struct("start", "end")).alias("factors"))
        )


class ReferenceBlock:
    """An index of previously seen text that maps each window to its first occurrence."""

    def __init__(self, window: int):
        self._window = window
        self._segments: set[bytes] = set()
        self._index: dict[tuple, tuple[tuple, int]] = {}

    def factor(self, segment: bytes) -> Iterator[tuple[int, int, tuple | None]]:
        """Parse a segment and add it to the block.

        Yields (start, end, None) for each factor, and (start, end, words) for each new window.
        """
        if segment in self._segments:
            yield 0, segment.count(b" ") + 1, None
            return
        self._segments.add(segment)
        words, start = tuple(segment.split(b" ")), 0
        while (end := start + self._window) <= len(words):
            source, source_end = self._index.setdefault(words[start:end], (words, end))
            if source is words and source_end == end:
                yield start, end, words[start:end]
            else:
                for word, source_word in zip(words[end:], source[source_end:]):
                    if word != source_word:
                        break
                    end += 1
                yield start, end, None
            # Windows that cross a factor's end may match elsewhere, so resume at the first of them.
            start = end - self._window + 1


def _find_shared_segments(
    documents: DataFrame, window: int, block_segments: int, store: Steps
) -> DataFrame:
    """Return the words and locations of the segments whose anchor occurs more than once."""
    anchor_lists = documents.select(document_key(), text_or_empty()).mapInArrow(
        partial(_list_anchors, window),
        f"document {DOCUMENT_KEY_TYPE}, anchors array<bigint>",
    )
    with Steps(documents.sparkSession) as temp_store:
        anchor_lists = temp_store.materialize(anchor_lists)
        anchors = anchor_lists.selectExpr("document.*", "explode(anchors) AS anchor")
        shared_anchors = temp_store.materialize(
            anchors.groupBy("anchor")
            .count()
            .filter("count > 1")
            .selectExpr("anchor", f"ceil(count / {block_segments}) AS parts")
        )
        # Both join inputs are materialized, so Spark can split a skewed anchor's partition.
        shared_by_document = store.materialize(
            anchors.join(shared_anchors.hint("shuffle_hash"), "anchor")
            .groupBy(struct("doc_id", "text_hash").alias("document"))
            .agg(collect_set(struct("anchor", "parts")).alias("shared"))
        )
    return (
        join_to_documents(
            documents.select("doc_id", "text"), shared_by_document, "shared", "inner"
        )
        .select(
            document_key(),
            text_or_empty(),
            "shared",
            xxhash64("doc_id", "text").alias("salt"),
        )
        .mapInArrow(
            partial(_extract_segments, window),
            f"{_LOCATION_SCHEMA}, anchor bigint, words binary",
        )
    )


def _segments(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor and start and end word indices. The leftmost hash wins ties."""
    ngram_length = max(2 * window // 5, 1)
    hashes = hash_ngrams(words.hashes(), ngram_length)
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    covered = 1
    ngrams_per_window = window - ngram_length + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_starts, _ = find_ngram_starts(words.offsets, window)
    anchor_idx = minima[window_starts] & 0xFFFFFFFF
    first_idx = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
    last_idx = np.flatnonzero(np.diff(anchor_idx, append=-1))
    return (
        hashes[anchor_idx[first_idx]],
        window_starts[first_idx],
        window_starts[last_idx] + window,
    )


def _list_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(*from_string_array(batch["text"]))
        anchors, starts, _ = _segments(words, window)
        anchor_lists = to_list_array(anchors, np.searchsorted(starts, words.offsets))
        yield pa.record_batch({"document": batch["document"], "anchors": anchor_lists})


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shared-anchor segments. In-batch duplicates are already factors, with null `words`."""
    for batch in map(_sort_distinct_documents, slice_batches(batches)):
        words = split_words(*from_string_array(batch["text"]))
        anchors, starts, ends = _segments(words, window)
        shared_anchors = batch["shared"].flatten()
        shared_idx = pc.index_in(anchors, shared_anchors.field("anchor"))
        part_counts = (
            shared_anchors.field("parts").take(shared_idx).fill_null(0).to_numpy()
        )
        joined_text = pc.binary_join(
            to_list_array(words.strings(), [0, len(words.starts)]), " "
        )
        joined_text = joined_text[0].as_buffer().to_pybytes()
        byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        selected = np.flatnonzero(part_counts)
        seen = set()
        # Emit in chunks: segments overlap, so their total size can be many times that of the text.
        for chunk in np.array_split(
            selected, len(selected) * window // len(words.starts) + 1
        ):
            first, n_parts = starts[chunk], part_counts[chunk]
            rows = np.searchsorted(words.offsets, first, side="right") - 1
            start = first - words.offsets[rows]
            texts = []
            for low, high in zip(
                byte_offsets[first].tolist(), byte_offsets[ends[chunk]].tolist()
            ):
                text = joined_text[low : high - 1]
                texts.append(None if text in seen else text)
                seen.add(text)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(rows),
                    "part": (batch["salt"].to_numpy()[rows] + start) % n_parts,
                    "parts": n_parts,
                    "start": start,
                    "end": start + ends[chunk] - first,
                    "anchor": anchors[chunk],
                    "words": pa.array(texts, pa.binary()),
                }
            )


def _document_keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Return each row's `document` key as a tuple that matches Spark's sort order."""
    doc_id, text_hash = batch["document"].flatten()
    fields = doc_id.is_valid(), doc_id.fill_null(0), text_hash
    return zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))


def _sort_distinct_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate and sort the batch by document key."""
    row_by_key = {key: row for row, key in enumerate(_document_keys(batch))}
    return batch.take([row_by_key[key] for key in sorted(row_by_key)])


def _factorize_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield factors (with null `words`), plus the new windows of anchors with multiple parts."""
    block = block_key = prev_location = None
    for batch in batches:
        columns = [
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("anchor", "part", "parts", "start", "end", "words")
        ]
        segments = zip(_document_keys(batch), *columns)
        spans = []
        for row, (
            doc_key,
            anchor,
            part,
            n_parts,
            seg_start,
            seg_end,
            words,
        ) in enumerate(segments):
            if words is None:
                spans.append((row, seg_start, seg_end, None))
                continue
            if (anchor, part) != block_key:
                block = ReferenceBlock(window)
                block_key = (anchor, part)
            elif (doc_key, seg_start) == prev_location:
                continue
            prev_location = doc_key, seg_start
            for start, end, unseen in block.factor(words):
                if unseen is None or n_parts > 1:
                    spans.append(
                        (
                            row,
                            seg_start + start,
                            seg_start + end,
                            unseen and b" ".join(unseen),
                        )
                    )
        if spans:
            rows, starts, ends, words = zip(*spans)
            keys = batch.select(["document", "part", "parts"]).take(pa.array(rows))
            yield pa.record_batch(
                [
                    *keys.columns,
                    pa.array(starts),
                    pa.array(ends),
                    pa.array(words, pa.binary()),
                ],
                names=[*keys.schema.names, "start", "end", "words"],
            )


def _remove_spans(texts: pa.Array, factors: pa.ListArray) -> pa.StructArray:
    data, text_offsets = from_string_array(texts)
    words = split_words(data, text_offsets)
    flat_factors = factors.flatten()
    shift = np.repeat(
        words.offsets[:-1], pc.list_value_length(factors).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            shift + flat_factors.field(name).to_numpy(), minlength=len(words.starts) + 1
        )
        for name in ("start", "end")
    )
    starts, ends = find_true_runs(
        np.cumsum(start_counts - end_counts)[:-1] > 0, words.offsets
    )

    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    span_offsets = np.searchsorted(starts, words.offsets)
    low = words.starts[starts]
    high = np.minimum(np.append(words.starts, len(data))[ends], text_offsets[rows + 1])
    remaining = np.delete(data, expand_ranges(low, high - low))
    spans = {"start": starts - words.offsets[rows], "end": ends - words.offsets[rows]}
    return pa.record_batch(
        {
            "text": to_string_array(
                remaining, text_offsets - lengths_to_offsets(high - low)[span_offsets]
            ),
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "removed": to_list_array(
                pa.record_batch(spans).to_struct_array(), span_offsets
            ),
        }
    ).to_struct_array()
