"""Tests for reading landing files. All files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from tests.builders import HEADER, make_csv_line, make_df, write_files
from tests.comparing import collect_sorted_rows
from tillhouse.operators.csv_records import split_cells
from tillhouse.plans.ingest.landing import read_csv_file, read_landing
from tillhouse.schema import LANDING_ARCHIVE
from tillhouse.sources import csv_blocks
from tillhouse.sources.landing import to_arrow_uri, list_files, unpack_archive


def read_landing_records(spark, landing):
    return csv_blocks.read_record_texts(
        list_files(spark, landing), to_arrow_uri(spark, landing)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_records_across_block_boundaries(spark, monkeypatch, tmp_path, line_end):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 300)
    rng = random.Random(8)
    tokens = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\n\n", "\\", "x" * 40]
    cells = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(500)]
    records = [rng.choices(cells, k=rng.randint(1, 4)) for _ in range(200)]
    records.insert(100, ["a cell that is longer than several blocks\n" * 30])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    landing = write_files(
        tmp_path, {"export/big.csv": line_end * 400 + buffer.getvalue()}
    )

    assert len(buffer.getvalue()) > 20 * csv_blocks.BLOCK_BYTES
    assert collect_sorted_rows(
        split_cells(read_landing_records(spark, landing)), "is_header", "cells"
    ) == sorted((i == 0, record) for i, record in enumerate(records))


@pytest.mark.parametrize("block_bytes", [7, 100])
def test_quote_in_unquoted_field_is_literal(spark, monkeypatch, tmp_path, block_bytes):
    rng = random.Random(9)
    cells = ['Pans 12" and up', 'Pizza 12"', '"Two\nlines"', '"\n,\n"', "Food"]
    text = "\n".join(",".join([str(i), *rng.choices(cells, k=3)]) for i in range(150))
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
    records_df = split_cells(
        read_landing_records(spark, write_files(tmp_path, {"a/sales.csv": text}))
    )
    assert collect_sorted_rows(records_df, "cells") == sorted(
        (row,) for row in csv.reader(io.StringIO(text))
    )


def test_unreadable_files_are_skipped_and_logged(spark, tmp_path, caplog):
    files = {
        "a/missing.csv": HEADER.removesuffix(",Rating") + "\nI-1",
        "a/doubled.csv": HEADER + ",Sales\nI-2",
        "a/long.csv": "\n".join(
            [HEADER, make_csv_line("I-3"), make_csv_line("I-4") + ","]
        ),
        "a/empty.csv": "",
        "a/short.csv": HEADER + "\nI-5,A",
    }
    records_df = read_landing(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(records_df, "invoice_id", "branch", "city") == [
        ("I-5", "A", None)
    ]
    assert "a/missing.csv: missing columns rating" in caplog.text
    assert "a/doubled.csv: doubled columns total" in caplog.text
    assert "a/long.csv: 1 records longer than the header" in caplog.text
    assert "a/empty.csv: no header" in caplog.text


def test_unclosed_quote_is_logged_without_materializing_record(
    spark, monkeypatch, tmp_path, caplog
):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 50_000)
    malformed_lines = [HEADER, make_csv_line("I-1"), make_csv_line('"I-2')]
    files = {
        "a/small.csv": malformed_lines,
        "a/large.csv": malformed_lines + [make_csv_line("I-3")] * 5000,
    }
    landing = write_files(
        tmp_path, {name: "\n".join(lines) for name, lines in files.items()}
    )
    large_file_df = read_landing_records(spark, landing).filter(
        "file_path = 'a/large.csv'"
    )
    assert collect_sorted_rows(large_file_df, "record") == [(None,)]
    assert collect_sorted_rows(read_landing(spark, landing)) == []
    assert all(f"{name}: a quote is never closed" in caplog.text for name in files)


def test_driver_warnings_are_capped(spark, monkeypatch, tmp_path, caplog):
    monkeypatch.setattr("tillhouse.session.MAX_WARNINGS_HERE", 2)
    read_landing(spark, write_files(tmp_path, {f"a/{n}.csv": "" for n in range(5)}))
    assert caplog.text.count("Unreadable file") == 2 and "All 5 warnings" in caplog.text


def test_read_csv_file_returns_records_or_raises_with_reason(spark, tmp_path):
    write_files(
        tmp_path,
        {"good one.txt": f"{HEADER}\n{make_csv_line('I-1')}", "bad.csv": HEADER[1:]},
    )
    records_df = read_csv_file(spark, f"{tmp_path}/good one.txt")
    assert collect_sorted_rows(records_df, "file_path", "total") == [
        ("good one.txt", 21)
    ]
    with pytest.raises(ValueError, match="missing columns invoice_id"):
        read_csv_file(spark, f"{tmp_path}/bad.csv")


def test_reads_hidden_files_and_paths_with_special_characters(spark, tmp_path):
    names = [
        "a/_sales.csv",
        "a/.sales.csv",
        "_b/sales.csv",
        "c [1]/d=1/{x}#?.csv",
        "top.csv",
    ]
    names += ["12:30/sales.csv", "e/sales 12:30.csv"]
    text = "﻿" + HEADER + '\r\n"I\r\n1",A\r\n'
    records_df = read_landing(spark, write_files(tmp_path, dict.fromkeys(names, text)))
    assert collect_sorted_rows(records_df, "file_path", "invoice_id", "branch") == [
        (name, "I\r\n1", "A") for name in sorted(names)
    ]


def test_unpack_archive_preserves_bytes_and_all_files_are_listed(spark, tmp_path):
    files = {"a b/c/é+%20.csv": "﻿é\r\n", "a b/empty.csv": "", "d/.hidden.gz": "x"}
    archive_rows = [
        {"file_path": path, "file_text": text} for path, text in files.items()
    ]
    landing = tmp_path / "land ing"
    unpack_archive(make_df(spark, LANDING_ARCHIVE, *archive_rows), str(landing))
    assert all(
        (landing / path).read_bytes() == text.encode() for path, text in files.items()
    )
    assert collect_sorted_rows(
        list_files(spark, str(landing)), "file_path", "file_bytes"
    ) == sorted((path, len(text.encode())) for path, text in files.items())


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = make_df(
        spark, LANDING_ARCHIVE, {"file_path": "a/../../out.csv", "file_text": "x"}
    )
    with pytest.raises(Exception, match="not a plain path"):
        unpack_archive(archive_df, str(tmp_path / "landing"))
    assert not (tmp_path / "out.csv").exists()
