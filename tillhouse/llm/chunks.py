"""Array chunking and content-based chunk fingerprinting, using only built-in SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    collect_set,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row instead of per element in a lambda."""
    return transform(array(value), func)[0]


def cuts_to_ranges(boundaries: Column, size: Column) -> Column:
    """Convert ascending chunk boundaries to (`start`, `end`) ranges covering 0 to `size`."""
    return evaluate_once(
        boundaries,
        lambda boundaries: zip_with(
            array_prepend(boundaries, 0),
            array_append(boundaries, size),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        ),
    )


def between(items: Column, start: Column, end: Column) -> Column:
    """Slice an array over the zero-based range [`start`, `end`)."""
    return F.slice(items, start + 1, end - start)


def positions(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based array indices for which `predicate(index)` is true."""
    return F.filter(transform(items, lambda _, index: index), predicate)


def fingerprint(chunk: Column) -> Column:
    return xxhash64(chunk)


def find_chunk_collisions(chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a fingerprint and return (`chunk`, `variant`) rows.

    The chunk that sorts first for each fingerprint is variant 0 and is omitted, so the result is
    nearly always empty. Two chunks have the same fingerprint and variant if and only if their bytes
    match. Map-side aggregation means each task shuffles a distinct chunk only once.
    """
    grouped = chunks.groupBy(fingerprint(col("chunk"))).agg(
        collect_set("chunk").alias("texts")
    )
    return (
        grouped.filter("size(texts) > 1")
        .select(posexplode(sort_array("texts")).alias("variant", "chunk"))
        .filter("variant > 0")
    )
