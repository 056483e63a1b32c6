"""Ready-to-run jobs over a directory containing `documents`, `embeddings` and `labels` tables.

Jobs that tokenize text accept the directory of vocabulary files, which defaults to TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    regexp_replace,
    sha2,
    transform,
    trim,
    when,
)

from tillhouse.llm.byte_codec import encode_documents
from tillhouse.llm.corpus import read_corpus_table, text_or_empty
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.prefix_bpe import PrefixBpe, read_ranks
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_store import write_token_store
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.llm.toxicity.classifier import train_toxicity_model
from tillhouse.llm.vector_search import search_top_k
from tillhouse.sources.scratch import Scratch

TOXICITY_THRESHOLD = 0.5


def wavelet_token_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Store all token ids as wavelet matrices and read back each document's span and checksum."""
    store = write_token_store(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        Scratch(spark) / "tokens",
        end_id=2,
    )
    return store.documents(as_bytes=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def kd_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer-quantized inner product."""

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    top_k = search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return top_k.withColumn("score", col("score").try_cast("bigint"))


def cost_balanced_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces with their checksums."""
    return build_packed_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def prefix_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    bpe = PrefixBpe(
        read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    )
    return encode_documents(
        _read_documents(spark, data_dir), bpe, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans with an earlier occurrence and return a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=20)
    normalized = regexp_replace(
        regexp_replace(text_or_empty(), r"[\x09-\x0D]", " "), "  +", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )


def weak_supervision_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those whose labels were held out of training."""
    documents = _read_documents(spark, data_dir)
    score = toxicity_score(documents, read_corpus_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(4, 0.85)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line chunks and return the text with total and removed line counts."""
    deduplicated = remove_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed 512 tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > 512)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is retained."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def toxicity_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Train a toxicity model without the held-out labels and return a column that scores `text`."""
    return train_toxicity_model(documents, labels.filter(~_is_held_out())).score(
        text_or_empty()
    )


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the pieces of packed 2,048-token sequences, with binary token ids and checksums."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        documents, tokenizer_path, end_id=1, as_bytes=True
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout used to evaluate the toxicity model."""
    return expr("crc32(CAST(doc_id AS string)) % 5 <=> 0")
