"""Removing repeated runs of lines by content-defined chunks, with SQL functions only.

A hash rolls over the hashes of a text's lines, and a chunk ends where it is lower than just before
and just after. Only nearby lines decide that, so a passage is cut alike wherever it stands, apart
from its first and last few lines. Cuts are never adjacent; a chunk has three lines on average.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm import chunks
from tillhouse.llm.chunks import between, evaluate_once, positions, cuts_to_ranges
from tillhouse.llm.corpus import join_to_documents, document_key, text_or_empty
from tillhouse.llm.groups import with_group_aggregates
from tillhouse.llm.steps import Steps, materialize_until_exit
from tillhouse.operators.joins import skew_safe_join


def remove_repeated_lines(documents: DataFrame, min_lines: int = 2) -> DataFrame:
    """The documents without the chunks whose very bytes also stand earlier in the corpus.

    Lines end at a line feed. Chunks with fewer than `min_lines` lines that are not blank always
    stay. Adds `n_lines`, `n_removed` and `removed`, the (`start`, `end`) line ranges taken out.
    A null or empty text has no lines and stays as it is; a text may also become empty. Repeated
    rows are one document, null ids come first, and an empty table stays empty. Other columns pass
    through, unless named like an added one.
    """
    edited = join_to_documents(
        documents, find_repeated_chunks(documents, min_lines), "removed"
    )
    edited = edited.withColumn("removed", coalesce("removed", array()))
    removed = col("removed")
    remaining = evaluate_once(
        _split_lines(),
        lambda lines: array_join(_remove_line_ranges(lines, removed), "\n"),
    )
    return edited.withColumns(
        {
            "text": when(size(removed) > 0, remaining).otherwise(col("text")),
            "n_lines": when(text_or_empty() == "", 0)
            .otherwise(size(_split_lines()))
            .cast("bigint"),
            "n_removed": aggregate(
                removed,
                lit(0).cast("bigint"),
                lambda n, run: n + run["end"] - run["start"],
            ),
        }
    )


def find_repeated_chunks(documents: DataFrame, min_lines: int) -> DataFrame:
    """For each `document` that has any, the line ranges to be `removed`, in order."""
    found = documents.select(document_key(), text_or_empty()).select(
        "document", inline(chunk_lines(_split_lines(), min_lines))
    )
    with Steps(documents.sparkSession) as steps:
        clashes = steps.materialize(chunks.find_chunk_collisions(found))
        occurrences = steps.materialize(
            skew_safe_join(found, clashes, "chunk", "left").select(
                chunks.fingerprint(col("chunk")).alias("fingerprint"),
                coalesce("variant", lit(0)).alias("variant"),
                struct("document", "start", "end").alias("place"),
            )
        )
        compared = with_group_aggregates(
            occurrences,
            ["fingerprint", "variant"],
            "place",
            first_place=(F.min, "place"),
        )
        return materialize_until_exit(
            compared.filter("place > first_place")
            .select("place.*")
            .groupBy("document")
            .agg(sort_array(collect_set(struct("start", "end"))).alias("removed"))
        )


def chunk_lines(lines: Column, min_lines: int) -> Column:
    """(`start`, `end`, `chunk`) for each chunk with at least `min_lines` lines of content."""

    def cut(lines: Column) -> Column:
        def content(run: Column) -> Column:
            return between(lines, run["start"], run["end"])

        def is_substantial(run: Column) -> Column:
            filled = F.filter(content(run), lambda line: line.rlike(r"\S"))
            return size(filled) >= min_lines

        hashes = transform(lines, lambda line: xxhash64(line))
        runs = cuts_to_ranges(
            evaluate_once(evaluate_once(hashes, _rolling_hashes), _find_local_minima),
            size(lines),
        )
        return transform(
            F.filter(runs, is_substantial),
            lambda run: run.withField("chunk", array_join(content(run), "\n")),
        )

    return evaluate_once(lines, cut)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _rolling_hashes(hashes: Column) -> Column:
    """A cyclic-polynomial hash of each line together with the one before it."""

    def roll(own: Column, at: Column) -> Column:
        previous = get(hashes, at - 1)
        rotated = shiftleft(previous, 1).bitwiseOR(shiftrightunsigned(previous, 63))
        return rotated.bitwiseXOR(own)

    return transform(hashes, roll)


def _find_local_minima(rolled: Column) -> Column:
    """Positions lower than both neighbours. Nulls at the ends keep single lines from being cut."""
    return positions(
        rolled,
        lambda at: (rolled[at] < get(rolled, at - 1))
        & (rolled[at] < get(rolled, at + 1)),
    )


def _remove_line_ranges(lines: Column, removed: Column) -> Column:
    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], size(lines))
    return flatten(
        zip_with(starts, ends, lambda start, end: between(lines, start, end))
    )
