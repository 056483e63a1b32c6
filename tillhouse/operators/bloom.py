"""A Bloom filter stored as a table, so that it does not have to fit on one machine.

All bits for a value fall in one 64-bit word. Building the filter takes one aggregation, and probing
it takes one join on the word index.
"""

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs

# Allocating 16 bits per value and setting 6 gives a false positive rate of about 0.4%.
VALUES_PER_WORD = 4
BITS_SET_PER_VALUE = 6


def required_word_count(value_count: int) -> int:
    return value_count // VALUES_PER_WORD + 1


def build_bloom_filter(df: DataFrame, column: str, word_count: int) -> DataFrame:
    """Build the filter and return its non-zero words as `word` and `bits`."""
    probes = df.select(*alias_exprs(**_probe_exprs(column, word_count)))
    return probes.groupBy("word").agg(*alias_exprs(bits="bit_or(mask)"))


def probe_bloom_filter(
    df: DataFrame,
    column: str,
    bloom_filter: DataFrame,
    word_count: int,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, which is false only if the value is definitely not in the filter."""
    return (
        df.select("*", *alias_exprs(**_probe_exprs(column, word_count)))
        .join(bloom_filter, "word", "left")
        .selectExpr(
            *df.columns, f"coalesce(bits & mask = mask, false) AS {output_column}"
        )
    )


def _probe_exprs(column: str, word_count: int) -> dict[str, str]:
    hash_expr = f"xxhash64('bits', {column})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * index}) & 63))"
        for index in range(BITS_SET_PER_VALUE)
    )
    return {
        "word": f"pmod(xxhash64({column}), {word_count}L)",
        "mask": " | ".join(bit_exprs),
    }
