"""Exact deduplication with content-defined chunking, using only built-in SQL functions.

Each text is split at content-defined boundaries, and each distinct chunk is shuffled once to check
for hash collisions. A document is then represented by its signature (the `recipe` column), the
list of its chunk IDs, which is about 1% of the size of the text.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm import chunks
from tillhouse.llm.chunks import between, evaluate_once, positions, cuts_to_ranges
from tillhouse.llm.corpus import doc_id, text_or_empty
from tillhouse.llm.groups import with_group_aggregates
from tillhouse.llm.steps import Steps, materialize_until_exit
from tillhouse.operators.joins import skew_safe_join

# Matches a sentence or line including its terminator, or 512 characters of a longer one.
_SENTENCE = r"(?s)[^.\n]{0,511}+.|[^.\n]++"
MEAN_CHUNK_SENTENCES = 16
MAX_CHUNK_SENTENCES = 64


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster, but is equivalent only for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    survivor: Callable[[Column | str], Column] = F.max,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Rows are duplicates if their normalized texts are byte-identical; null text is treated as empty.
    `survivor` (`F.max` or `F.min`) selects the ID to keep in each group. Repeated rows each count
    toward `group_size`, and all rows with the selected ID are kept. A null ID is kept only if its
    group has no non-null ID. Other columns are ignored, and empty input returns no rows.
    """
    normalized = documents.select(doc_id(), normalize(text_or_empty()).alias("text"))
    digest = sha2("text", 256).alias("text_sha256")
    text_chunks = split_content_defined_chunks(col("text"))
    with Steps(documents.sparkSession) as steps:
        exploded_chunks = normalized.select(digest, "text").select(
            "text_sha256", posexplode(text_chunks).alias("place", "chunk")
        )
        collisions = steps.materialize(chunks.find_chunk_collisions(exploded_chunks))
        variants = steps.materialize(
            skew_safe_join(exploded_chunks, collisions, "chunk")
            .groupBy("text_sha256")
            .agg(sort_array(collect_set(struct("place", "variant"))).alias("variants"))
        )
        fingerprints = normalized.select(
            "doc_id", digest, transform(text_chunks, chunks.fingerprint).alias("ids")
        )
        signatures = materialize_until_exit(
            skew_safe_join(fingerprints, variants, "text_sha256", "left").select(
                "doc_id", "text_sha256", struct("ids", "variants").alias("recipe")
            )
        )
    groups = with_group_aggregates(
        signatures,
        ["recipe"],
        "doc_id",
        keep_id=(survivor, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def split_content_defined_chunks(text: Column) -> Column:
    """Split text losslessly into chunks, with boundaries determined by sentence hashes.

    An edit therefore changes only nearby chunks. Each chunk is at most 32,768 characters long.
    """

    def chunk_sentences(sentences: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return (index > 0) & (
                xxhash64(sentences[index]) % MEAN_CHUNK_SENTENCES == 0
            )

        def split_by_max_size(span: Column) -> Column:
            start, end = span["start"], span["end"]
            return transform(
                sequence(start, greatest(start, end - 1), lit(MAX_CHUNK_SENTENCES)),
                lambda index: array_join(
                    between(sentences, index, least(index + MAX_CHUNK_SENTENCES, end)),
                    "",
                ),
            )

        spans = cuts_to_ranges(positions(sentences, is_boundary), size(sentences))
        return flatten(transform(spans, split_by_max_size))

    return evaluate_once(regexp_extract_all(text, lit(_SENTENCE), 0), chunk_sentences)
