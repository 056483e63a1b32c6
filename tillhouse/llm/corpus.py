"""Helpers for reading a corpus and joining per-document results back to it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Return a key that identifies and orders documents, even with duplicate or null IDs."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def join_to_documents(
    documents: DataFrame, results: DataFrame, column: str, how: str = "left"
) -> DataFrame:
    """Add `column` from `results`, which must have at most one row per `document` key.

    Results grow with the corpus, so they are never broadcast. They are much smaller than the
    texts, so a shuffle hash join is used to avoid sorting the texts.
    """
    packed = results.select(struct("document", column).alias(column)).hint(
        "shuffle_hash"
    )
    joined = documents.drop(column).join(
        packed, document_key() == col(column)["document"], how
    )
    return joined.withColumn(column, col(column)[column])
