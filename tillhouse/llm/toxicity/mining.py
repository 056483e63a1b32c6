"""Mine words and stems that indicate toxicity from a bounded set of examples."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from tillhouse.llm.arrays import offsets_to_row_indices, slice_batches
from tillhouse.llm.toxicity.terms import Bags, find_term_matches

STEM_LENGTHS = (3, 8)
# One selected term per this many words reduces a text's uncovered weight by a factor of e.
_WORDS_PER_TERM = 100
# Among many thousands of rarer terms, some would occur only in toxic texts by chance.
_MIN_OCCURRENCES = 6
_MIN_GAIN = 0.4


def mine_terms(examples: DataFrame) -> list[str]:
    """Select a small set of terms that cover the toxic examples and rarely occur in the others.

    `examples` has `text` and `target`, the probability of being toxic. Terms are selected greedily
    by marginal gain. A text already covered by its insults therefore contributes few of its other
    words, even if the examples contain many near-duplicates of it.
    """
    candidates = _candidates(examples)
    if not candidates:
        return []

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = Bags.of(batch["text"])
            is_candidate = np.zeros(len(bags.vocabulary), bool)
            for word_ids, _ in find_term_matches(bags.vocabulary, candidates):
                is_candidate[word_ids] = True
            text_indices, codes = bags.find(is_candidate)
            matches = batch.drop_columns("text").take(text_indices)
            matches = matches.append_column("word", bags.vocabulary.take(codes))
            yield matches.append_column(
                "share", pa.array(_word_shares(bags)[text_indices])
            )

    occurrences = (
        examples.select(xxhash64("text").alias("example"), "target", "text")
        .mapInArrow(
            find_occurrences, "example bigint, target double, word string, share double"
        )
        .groupBy("example", "target", "word")
        .agg((F.max("share") * count("*")).alias("share"))
        .toArrow()
        .sort_by([("example", "ascending"), ("word", "ascending")])
    )
    return _greedy_set_cover(occurrences, candidates)


def _word_shares(bags: Bags) -> np.ndarray:
    """Return the length-normalised weight of a single word in each text."""
    return _WORDS_PER_TERM / (bags.sizes() + _WORDS_PER_TERM)


def _candidates(examples: DataFrame) -> list[str]:
    """Return terms with enough toxic weight and far less clean weight, most specific first."""

    def sum_word_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = Bags.of(batch["text"])
            target = batch["target"].to_numpy()
            share = _word_shares(bags)
            weights = {
                "seen": target,
                "toxic": target * share,
                "clean": (1 - target) * share,
            }
            text_indices = offsets_to_row_indices(bags.offsets)
            sums = {
                name: np.bincount(bags.codes, weight[text_indices]).astype(float)
                for name, weight in weights.items()
            }
            yield pa.record_batch({"word": bags.vocabulary, **sums})

    sum_exprs = [F.sum(name).alias(name) for name in ("seen", "toxic", "clean")]
    lengths_expr = f"filter(sequence{STEM_LENGTHS}, n -> n <= length(word))"
    terms_expr = (
        f"array_append(transform({lengths_expr}, n -> left(word, n) || '*'), word)"
    )
    candidate_stats = (
        examples.mapInArrow(
            sum_word_weights, "word string, seen double, toxic double, clean double"
        )
        .groupBy("word")
        .agg(*sum_exprs)
        .selectExpr("*", f"explode({terms_expr}) AS term")
        .groupBy("term")
        .agg(*sum_exprs)
        .filter(f"round(seen) >= {_MIN_OCCURRENCES} AND toxic > 2 * clean")
        .filter(f"round(toxic - clean, 6) >= {_MIN_GAIN}")
    )
    candidates = [row.term for row in candidate_stats.collect()]
    return sorted(candidates, key=lambda term: (term.endswith("*"), -len(term), term))


def _greedy_set_cover(occurrences: pa.Table, candidates: list[str]) -> list[str]:
    _, example_ids = np.unique(occurrences["example"].to_numpy(), return_inverse=True)
    target = occurrences["target"].to_numpy()
    share = occurrences["share"].to_numpy().copy()
    encoded = occurrences["word"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    word_ids, term_ids = map(
        np.concatenate, zip(*find_term_matches(encoded.dictionary, candidates))
    )
    uncovered = np.ones(example_ids.max() + 1)
    selected = []
    while True:
        row_gains = (
            target * uncovered[example_ids] * -np.expm1(-share) - (1 - target) * share
        )
        gains = np.bincount(term_ids, np.bincount(codes, row_gains)[word_ids]).round(6)
        if gains.max() < _MIN_GAIN:
            return selected
        selected.append(candidates[gains.argmax()])
        is_covered = np.isin(codes, word_ids[term_ids == gains.argmax()])
        uncovered *= np.exp(-np.bincount(example_ids, share * is_covered))
        share[is_covered] = 0
