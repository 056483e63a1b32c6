"""Tests for the corpus pipeline. The insults are synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_corpus_df,
    encode_with_reference,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels_df = spark.createDataFrame([], "doc_id bigint, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_its_target_content(spark, folder):
    clean = {n: generate_text(n, 200) for n in range(1000, 1200)}
    toxic = {
        n: f"{generate_text(n, 60)} idiot, pathetic scum" for n in range(2000, 2020)
    }
    boilerplate = "\n".join(generate_text(n, 3) for n in range(20, 28))
    passage = generate_text(30, 60)
    duplicates = {
        3000: boilerplate,
        3001: boilerplate,
        3002: f"{clean[1000]} and more",
        3003: f"{generate_text(31, 100)} {passage}",
        3004: f"{passage}\n{generate_text(32, 100)}",
    }
    rows = [*clean.items(), *toxic.items(), *duplicates.items(), *make_edge_case_rows()]
    docs_df = make_corpus_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    input_dtypes, expected = docs_df.dtypes, {**clean, **toxic, **duplicates}
    expected_changes = [
        dict.fromkeys(toxic),
        {3001: None},
        {3002: None},
        {3004: generate_text(32, 100)},
    ]

    *cleaning_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), change in zip(cleaning_stages, expected_changes, strict=True):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        output_rows = docs_df.collect()
        expected = {
            doc_id: text for doc_id, text in {**expected, **change}.items() if text
        }
        assert docs_df.dtypes == input_dtypes
        assert {
            row.doc_id: row.text
            for row in output_rows
            if row.doc_id in range(1000, 4000)
        } == expected
        assert all(
            row.n_chars == len(row.text) for row in output_rows if row.text is not None
        )
        assert all(
            row[column] == "mine" for row in output_rows for column in CLASHING_COLUMNS
        )
        assert Counter(row.text for row in output_rows if not row.text) == {
            None: 2,
            "": 1,
        }
        assert (
            sum(
                row.doc_id == 7 and row.text.startswith(generate_text(3, 25))
                for row in output_rows
            )
            == 2
        )

    encoded = encode_with_reference(
        "byte_bpe_50k.json", [row.text for row in output_rows]
    )
    packed_totals = (
        pack(spark, docs_df, folder).agg(F.sum("length"), F.sum(length("ids"))).first()
    )
    assert (
        packed_totals[0] == packed_totals[1] / 4 == sum(len(ids) + 1 for ids in encoded)
    )


def test_filtering_emptied_documents_evaluates_udf_once(spark, folder):
    docs_df = make_corpus_df(
        spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    assert (
        deduplicated_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [1]


def test_empty_corpus_produces_empty_output(spark, folder):
    make_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
