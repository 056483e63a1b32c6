"""Tests for toxicity classification. The abusive texts and words are synthetic test data."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tillhouse.llm import jobs
from tillhouse.llm.toxicity.classifier import train_toxicity_model
from tillhouse.llm.toxicity.label_model import fit_label_model
from tillhouse.llm.toxicity.voters import Voters


def scores(spark, model, *texts) -> list[float]:
    scored_df = make_corpus_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_label_model_recovers_accuracies_and_voter_correlation_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.2
    rates = np.array(
        [[0.01, 0.02, 0.2, 0.02, 0.01, 0.03], [0.8, 0.6, 0.4, 0.7, 0.5, 0.9]]
    )
    votes = rng.random((40_000, 6)) < rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 2]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.toxic.texts == pytest.approx(8000, rel=0.05)
    for fitted, true_rates in zip([model.clean, model.toxic], rates):
        assert fitted.rates[:6] == pytest.approx(true_rates, abs=0.03)
        assert [
            {n, parent} for n, parent in enumerate(fitted.parents) if parent >= 0
        ] == [{2, 6}]
    correlated, independent = model.posterior(
        np.array([[0, 0, 1, 0, 0, 0, 1], [1, 0, 0, 0, 0, 1, 0]])
    )
    assert correlated < 0.05 and independent > 0.8


def test_voters_match_words_stems_and_patterns(spark):
    voters = Voters(mined=["grumb*"])
    long_text = "scumble " * 200 + "«Grumbolo»"
    texts = ["IDIOTS, shut up", long_text, "you are such a stupid clown", None]
    votes_df = make_corpus_df(spark, list(enumerate(texts))).select(
        "doc_id", voters.votes(col("text"))
    )
    assert [
        {name for bit, name in enumerate(voters.names) if votes >> bit & 1}
        for _, votes in sorted(votes_df.collect())
    ] == [
        {"stupidity", "dismissal", "dense_hits"},
        {"mined_0"},
        {"stupidity", "name_calling", "personal_attack", "repeated_hits", "dense_hits"},
        set(),
    ]


def test_classifier_generalizes_beyond_voter_lexicons_without_labels(spark):
    insults = ["idiot", "loser", "scum", "pathetic"]
    toxic_texts = [
        f"{generate_text(n, 40)} {insults[n % 4]} grumbo {insults[n % 3]} grumbo"
        for n in range(60)
    ]
    texts = toxic_texts + [generate_text(n, 44) for n in range(100, 400)]
    model = train_toxicity_model(
        make_corpus_df(spark, make_edge_case_rows() + list(enumerate(texts, 1000)))
    )
    unseen = generate_text(999, 40)
    actual = scores(spark, model, f"Grumbo {unseen} grumbo, grumbo!", unseen, "", None)
    assert actual[0] > 0.5 and max(actual[1:]) < 0.1 and actual[2] == actual[3]


def test_training_learns_new_language_from_labels_and_ignores_held_out_labels(
    spark, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return crc32(str(doc_id).encode()) % 5 == 0

    def run_toxicity_job(name: str, labels: list[tuple]) -> list[tuple]:
        make_corpus_df(spark, rows).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
        labels_df.write.parquet(str(tmp_path / name / "labels.parquet"))
        return collect_sorted_rows(
            jobs.weak_supervision_toxicity(spark, str(tmp_path / name))
        )

    rows = [
        (n, generate_text(n, 60) + f" zorg{n}a zorg{n}b" * (n % 4 == 0))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (8, 0), (999, 1)]
    actual = run_toxicity_job("true", labels + edge_case_labels)
    assert [(n, held_out, predicted) for n, held_out, _, predicted in actual] == [
        (n, is_held_out(n), int(n % 4 == 0)) for n in range(400)
    ]
    assert_same_rows(
        run_toxicity_job(
            "flipped", [(n, toxic ^ is_held_out(n)) for n, toxic in labels]
        ),
        actual,
    )
