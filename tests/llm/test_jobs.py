"""Test the jobs on sample data against reference SQL or libraries, and on empty tables."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import encode_with_reference, get_executed_plan, read_sample_rows
from tests.llm.test_byte_codec import codecs
from tillhouse.llm import jobs
from tillhouse.llm.steps import Steps

JOBS_WITH_SQL = [
    jobs.exact_dedup,
    jobs.kd_tree_search,
    jobs.substring_dedup,
    jobs.ngram_jaccard_join,
]
SHUFFLE_FREE_JOBS = [
    jobs.token_counts,
    jobs.cost_balanced_packing,
    jobs.prefix_bpe_round_trip,
]
OTHER_JOBS = [jobs.wavelet_token_store, jobs.weak_supervision_toxicity, jobs.line_dedup]


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, job.__name__)


@pytest.mark.parametrize("job", JOBS_WITH_SQL + SHUFFLE_FREE_JOBS + OTHER_JOBS)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, job):
    for name in ("documents.parquet", "embeddings.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", SHUFFLE_FREE_JOBS)
def test_encoding_prunes_columns_and_avoids_shuffle(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


@pytest.mark.parametrize("job", [jobs.exact_dedup, jobs.line_dedup])
def test_plans_contain_no_python_operators(spark, sample_dir, monkeypatch, job):
    plans = []
    original_materialize = Steps.materialize

    def materialize_spy(self, df):
        plans.append(get_executed_plan(df))
        return original_materialize(self, df)

    monkeypatch.setattr(Steps, "materialize", materialize_spy)
    plans.append(get_executed_plan(job(spark, sample_dir)))
    assert len(plans) > 2
    assert not any(
        keyword in "".join(plans)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_token_store(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_rows(sample_dir))
    encoded = [ids + [2] for ids in encode_with_reference("word_bpe_49k.json", texts)]
    lengths = list(map(len, encoded))
    expected = zip(doc_ids, [0, *accumulate(lengths)], lengths, map(checksum, encoded))
    assert collect_sorted_rows(jobs.wavelet_token_store(spark, sample_dir)) == list(
        expected
    )


def test_token_counts(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_rows(sample_dir))
    assert collect_sorted_rows(jobs.token_counts(spark, sample_dir)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in zip(
            doc_ids, texts, encode_with_reference("byte_bpe_50k.json", texts)
        )
    ]


def test_round_trip(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        ids = codecs()[1].encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_rows(jobs.prefix_bpe_round_trip(spark, sample_dir)) == expected
    )


def test_packing(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_rows(sample_dir))
    ids_by_doc = dict(
        zip(
            doc_ids,
            (ids + [1] for ids in encode_with_reference("byte_bpe_50k.json", texts)),
        )
    )
    packed_counts = Counter()
    sequences = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        crc,
        total_tokens,
        sequence_id,
        offset,
    ) in collect_sorted_rows(jobs.cost_balanced_packing(spark, sample_dir)):
        ids = ids_by_doc[doc_id]
        assert (start, crc, total_tokens) == (
            packed_counts[doc_id],
            checksum(ids[start:][:length]),
            len(ids),
        )
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert packed_counts.total() > 0.995 * 2048 * len(sequences)


def test_toxicity_on_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = jobs.weak_supervision_toxicity(spark, sample_dir).join(labels, "doc_id")
    confusion_matrix = Counter(
        collect_sorted_rows(scored_df.where("held_out"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 0
    )
    assert confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
