"""Builders for small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.corpus import document_key
from tillhouse.llm.tokenizing import resolve_tokenizer_path

Row = tuple[int | None, str | None]

# Names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    "document removed n_removed n_words n_lines start end chunk ids node part anchor shared salt "
    "_salt score votes target component_id n_tokens offset text_hash variant place a.b"
).split()

# Edge cases for the tokenizers' pre-tokenization patterns.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  ",
    "b",
    "it's  I'll 'd.'s,'re ?! x.y,z",
    "one\n\n two \n three\n\nfour\t\tfive\r\nsix \x0b\x0c\x1c\x85",
    "no   break   wide　 space   ogham",
    "end<|endoftext|>start   <|endoftext|> <|startoftext|>. <|ENDOFTEXT|>",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul ǅ ß é ́ Ünï 12345 ½",
    "日本語のテキスト 한국어 🙂🙂 👩‍👩‍👧 مرحبا \x00 �",
    "=" * 300 + " " + "a" * 5000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a pseudo-random word sequence unique to the seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "é", "sch", "Po"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[Row]:
    """Build rows covering null, duplicate and extreme ids, duplicate rows, and odd or long text."""
    shared_text = "\n".join(generate_text(seed, 12) for seed in range(900, 906))
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, None),
        (None, generate_text(1, 30)),
        (None, shared_text),
        (-(2**63), generate_text(2, 30)),
        (2**63 - 1, shared_text),
        (7, generate_text(3, 25) + "\n" + generate_text(4, 25)),
        (7, generate_text(3, 25) + "\n" + generate_text(4, 25)),
        (7, shared_text.upper()),
        (8, shared_text),
        (8, shared_text),
        (9, generate_text(5, 30_000)),
    ]


def make_corpus_df(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes all of `CLASHING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **dict.fromkeys(CLASHING_COLUMNS, pa.array(["mine"] * len(rows), pa.string())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_in_document_order(documents: DataFrame) -> list[Row]:
    return [
        tuple(row)
        for row in documents.orderBy(document_key())[["doc_id", "text"]].collect()
    ]


def read_sample_rows(data_dir: str) -> list[Row]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def encode_with_reference(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library to get reference token ids."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
