"""Train a linear toxicity classifier on the label model's posteriors and score texts with it."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, xxhash64

from tillhouse.llm.arrays import (
    to_list_array,
    from_list_array,
    offsets_to_row_indices,
    slice_batches,
)
from tillhouse.llm.corpus import doc_id, document_key, text_or_empty
from tillhouse.llm.steps import Steps
from tillhouse.llm.toxicity.label_model import LabelModel, fit_label_model
from tillhouse.llm.toxicity.logistic import SparseRows, fit_logistic, sigmoid
from tillhouse.llm.toxicity.mining import mine_terms
from tillhouse.llm.toxicity.terms import Bags
from tillhouse.llm.toxicity.voters import Voters

MAX_EXAMPLES = 20_000
_TYPICAL_WORDS = 50
_SHARED_FEATURES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over `terms`, with the voters and label model used to train it."""

    terms: list[str]
    weights: np.ndarray
    voters: Voters
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as an empty text."""
        terms, weights = self.terms, self.weights

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            log_odds = [
                _extract_features(batch["text"], terms).times(weights)
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate(log_odds)))

        return score(text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model on document texts and optional `labels` (`doc_id`, `toxic` 0 or 1).

    The label model is fitted on the votes of all documents. Terms are mined from at most
    `max_examples` labelled documents, and the classifier is fitted on at most as many documents
    with posteriors; both are sampled by hash. Labels other than 0 and 1 are ignored, and conflicts
    resolve to 1. Documents with a null id are unlabelled, examples are deduplicated by text, and
    other columns are ignored. With no evidence of toxicity, as in an empty table, all scores are
    low.
    """
    spark = documents.sparkSession
    if labels is None:
        labels = spark.range(0).selectExpr("id AS doc_id", "0 AS toxic")
    texts = documents.select(doc_id(), document_key(), text_or_empty())
    with Steps(spark) as steps:
        known_labels = steps.materialize(
            labels.select(doc_id(), col("toxic").cast("double"))
            .filter("toxic IN (0, 1)")
            .join(texts, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("target"))
        )
        labelled = _build_examples(
            texts, _sample_by_hash(known_labels, "doc_id", max_examples), "doc_id"
        )
        voters = Voters(mine_terms(steps.materialize(labelled)))

        votes = texts.select(
            "doc_id", "document", voters.votes(col("text")).alias("votes")
        )
        votes = steps.materialize(votes.join(known_labels, "doc_id", "left"))
        counts = votes.groupBy("votes", "target").count().toArrow()
        counts = counts.sort_by([("votes", "ascending"), ("target", "ascending")])
        label_model = fit_label_model(
            _unpack(counts, voters),
            counts["count"].to_numpy(),
            counts["target"].to_numpy(),
        )

        sample = _sample_by_hash(votes.distinct(), "document", max_examples).toArrow()
        posteriors = pa.array(
            label_model.posterior(_unpack(sample, voters)), pa.float64()
        )
        targets = pa.table(
            {
                "document": sample["document"],
                "target": sample["target"].fill_null(posteriors),
            }
        )
        examples = steps.materialize(
            _build_examples(texts, spark.createDataFrame(targets), "document")
        )
        terms = sorted({*voters.terms, *mine_terms(examples)})
        return ToxicityModel(terms, _fit_weights(examples, terms), voters, label_model)


def _sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    return df.orderBy(xxhash64(key), key).limit(sample_size)


def _build_examples(texts: DataFrame, sample: DataFrame, join_key: str) -> DataFrame:
    """Return one text and its `target` per key of a bounded sample, deduplicated by text."""
    examples = texts.join(broadcast(sample), join_key).groupBy(join_key, "target")
    examples = examples.agg(F.min("text").alias("text"))
    return examples.groupBy("text").agg(F.max("target").alias("target"))


def _unpack(table: pa.Table, voters: Voters) -> np.ndarray:
    return table["votes"].to_numpy()[:, None] >> np.arange(len(voters.names)) & 1


def _extract_features(texts: pa.Array, terms: list[str]) -> SparseRows:
    """Build the features: intercept, total hit count, total hit density and per-term density.

    The shared features let a term that is rare in the training set be weighted like a typical one.
    """
    bags, n_texts = Bags.of(texts), len(texts)
    (rows, columns), hits = np.unique(
        np.array(bags.hits(terms)), axis=1, return_counts=True
    )
    totals = np.bincount(rows, hits, n_texts)
    norms = np.sqrt(1 + bags.sizes() / _TYPICAL_WORDS)
    shared_features = [np.ones(n_texts), np.log1p(totals), np.log1p(totals / norms)]
    shared_columns, shared_rows = np.divmod(
        np.arange(_SHARED_FEATURES * n_texts), n_texts
    )
    return SparseRows(
        np.append(shared_rows, rows),
        np.append(shared_columns, _SHARED_FEATURES + columns),
        np.append(shared_features, np.log1p(hits / norms[rows])),
    )


def _fit_weights(examples: DataFrame, terms: list[str]) -> np.ndarray:
    """Fit the weights after aggregating examples with identical features (e.g. no hits)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, columns, values = _extract_features(batch["text"], terms)
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1))
            arrays = [
                to_list_array(entries[order], offsets) for entries in (columns, values)
            ]
            yield pa.record_batch(
                [*arrays, batch["target"]], ["features", "values", "target"]
            )

    # A non-toxic pseudo-example with no hits keeps scores low when there is no training signal.
    pseudo_example = examples.sparkSession.sql("SELECT '' AS text, 0D AS target")
    aggregated = (
        examples.unionByName(pseudo_example)
        .mapInArrow(
            featurize, "features array<bigint>, values array<double>, target double"
        )
        .groupBy("features", "values")
        .agg(count("*").alias("texts"), F.sum("target").alias("toxic"))
        .toArrow()
    )
    columns, offsets = from_list_array(aggregated["features"].combine_chunks())
    values, _ = from_list_array(aggregated["values"].combine_chunks())
    return fit_logistic(
        SparseRows(offsets_to_row_indices(offsets), columns, values),
        _SHARED_FEATURES + len(terms),
        aggregated["texts"].to_numpy(),
        aggregated["toxic"].to_numpy(),
    )
