"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage is a function `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory.
All stages but the last preserve the input columns and update `n_chars` for the texts they edit.
Null and empty texts pass through every stage and are packed as a single EOS token. Rows with the
same id and text are treated identically, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tillhouse.llm.jobs import TOXICITY_THRESHOLD, build_packed_pieces, toxicity_score
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.steps import Steps, materialize_until_exit
from tillhouse.llm.substring_dedup import remove_repeated_passages

# Shorter repeats are mostly stock phrases and notices; removing them would fragment valid text.
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the same input documents."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return docs.filter(toxicity_score(docs, labels) < TOXICITY_THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents left with no words as a result."""
    return _restore_columns(
        _drop_emptied_documents(remove_repeated_lines(_escape_columns(docs))), docs
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return _restore_columns(
        drop_near_duplicates(_escape_columns(docs), SimilarityConfig(5, 0.8)), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents left with no words as a result."""
    return _restore_columns(
        _drop_emptied_documents(
            remove_repeated_passages(_escape_columns(docs), PASSAGE_WORDS)
        ),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 2,048-token sequences."""
    return build_packed_pieces(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, materializing the output of each."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    with Steps(spark) as steps:
        for _, stage in cleaning_stages:
            docs = steps.materialize(stage(spark, docs, sf_dir))
        return materialize_until_exit(final_stage(spark, docs, sf_dir))


def _escape_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operators cannot overwrite them."""
    return docs.toDF(*map(_escape_column_name, docs.columns))


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*map(_escape_column_name, docs.columns)).toDF(*docs.columns)


def _escape_column_name(column: str) -> str:
    return (
        column
        if column in ("doc_id", "text", "n_chars")
        else f"column_{column.encode().hex()}"
    )


def _drop_emptied_documents(edited_df: DataFrame) -> DataFrame:
    is_unchanged = col("n_removed") == 0
    if "n_chars" in edited_df.columns:
        text_length = length("text").cast(edited_df.schema["n_chars"].dataType)
        edited_df = edited_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(text_length)
        )
    return edited_df.filter(is_unchanged | col("text").rlike(r"[^\x20\x09-\x0D]"))
