"""Read raw record strings from a list of CSV files without shuffling file contents.

Spark's CSV reader is unsuitable for till exports. It applies one header to all files, does not
expose a record's field count, cannot split files in multiline mode, and does its own file listing.
Here the unit of work is a *block*, a byte range of a listed file, and each task returns the records
that start in its blocks.
"""

import codecs
import io
import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors only need PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 16 * 1024 * 1024
_TASK_BYTES = 128 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPENING_BYTES = 64 * 1024

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = re.compile(
    rf'(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT_PATTERN}'.encode()
)
_WHOLE_FILE_CONTEXT = (
    "false AS starts_open",
    "true AS has_header",
    "false AS unclosed",
)


def read_record_texts(files: DataFrame, uri: str) -> DataFrame:
    """Read non-empty records from the files under `uri` as `file_path`, `is_header` and `record`.

    `files` must have `file_path` and `file_bytes`. A null record marks an unclosed quote at EOF.
    """
    size_stats = files.selectExpr(
        "max(file_bytes)", f"sum(file_bytes + {_OPENING_BYTES})"
    )
    max_file_bytes, total_cost_bytes = size_stats.first()
    blocks = (
        files.filter("file_bytes > 0")
        .selectExpr(
            "*", f"explode(sequence(0, file_bytes - 1, {BLOCK_BYTES})) AS start"
        )
        .selectExpr("file_path", "file_bytes", "start", f"start + {BLOCK_BYTES} AS end")
    )
    read_plan = blocks.filter(f"file_bytes <= {BLOCK_BYTES}").selectExpr(
        "*", *_WHOLE_FILE_CONTEXT
    )
    if (max_file_bytes or 0) > BLOCK_BYTES:
        read_plan = read_plan.union(
            _with_block_context(blocks.filter(f"file_bytes > {BLOCK_BYTES}"), uri)
        )
    num_partitions = max(
        (total_cost_bytes or 0) // _TASK_BYTES,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return read_plan.repartition(num_partitions, "file_path", "start").mapInArrow(
        partial(_read_blocks, uri), "file_path string, is_header boolean, record string"
    )


def _with_block_context(blocks: DataFrame, uri: str) -> DataFrame:
    """Pre-scan multi-block files and add the context needed to parse each block independently.

    Whether a block starts inside a quoted field (`starts_open`) depends on all preceding blocks.
    Each block either preserves the quote state, toggles it, or resets it to a fixed value, as a
    literal quote such as an inch mark does. The state is therefore the value at the last reset,
    flipped once per later toggle. A file that ends inside quotes (`unclosed`) is not read again,
    so its unterminated last record is never buffered.
    """
    file_window = "OVER (PARTITION BY file_path)"
    running_window = "OVER (PARTITION BY file_path ORDER BY start)"
    last_reset_expr = f"last(IF(if_closed = if_open, int(if_closed) + turns, NULL), true) {running_window}"
    input_ddl = ", ".join(f"{column} {dtype}" for column, dtype in blocks.dtypes)
    return (
        blocks.mapInArrow(
            partial(_scan_blocks, uri),
            f"{input_ddl}, if_closed boolean, if_open boolean, filled boolean",
        )
        .selectExpr(
            "*", f"count_if(if_closed AND NOT if_open) {running_window} AS turns"
        )
        .selectExpr(
            "*", f"(turns + coalesce({last_reset_expr}, 0)) % 2 = 1 AS ends_open"
        )
        .selectExpr(
            *blocks.columns,
            f"lag(ends_open, 1, false) {running_window} AS starts_open",
            f"start <=> min(IF(filled, start, NULL)) {file_window} AS has_header",
            f"max_by(ends_open, start) {file_window} AS unclosed",
        )
    )


def _scan_blocks(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for block in (block for batch in batches for block in batch.to_pylist()):
        state_if_closed = False
        state_if_open = True
        has_content = False
        for line, starts_in_block in _iter_lines(filesystem, root, block):
            if not starts_in_block:
                break
            state_if_closed = _ends_in_quoted_field(line, state_if_closed)
            state_if_open = _ends_in_quoted_field(line, state_if_open)
            has_content = has_content or bool(_strip_line_ending(line))
        scan_result = {
            "if_closed": state_if_closed,
            "if_open": state_if_open,
            "filled": has_content,
        }
        yield pa.RecordBatch.from_pylist([block | scan_result])


def _read_blocks(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for block in (block for batch in batches for block in batch.to_pylist()):
        if block["unclosed"]:
            records = [None] * block["has_header"]
        else:
            records = list(
                _iter_records(
                    _iter_lines(filesystem, root, block), block["starts_open"]
                )
            )
        if records:
            yield pa.record_batch(
                {
                    "file_path": pa.repeat(block["file_path"], len(records)),
                    "is_header": [block["has_header"]] + [False] * (len(records) - 1),
                    "record": pa.array(records, pa.string()),
                }
            )


def _iter_lines(
    filesystem: fs.FileSystem, root: str, block: dict
) -> Iterator[tuple[bytes, bool]]:
    """Yield `(line, starts_in_block)` from the first line that starts in the block through EOF."""
    with io.BufferedReader(
        filesystem.open_input_file(f"{root}/{block['file_path']}"), 1 << 20
    ) as file:
        offset = max(block["start"] - 1, 0)
        if block["start"]:
            file.seek(offset)
            offset += len(file.readline(block["end"] - offset))
        for line in file if offset < block["end"] else ():
            yield (
                line if offset else line.removeprefix(codecs.BOM_UTF8)
            ), offset < block["end"]
            offset += len(line)


def _iter_records(
    lines: Iterator[tuple[bytes, bool]], in_quotes: bool
) -> Iterator[str | None]:
    buffered_lines = []
    for line, starts_in_block in lines:
        if not (starts_in_block or buffered_lines):
            return
        if buffered_lines or not in_quotes:
            buffered_lines.append(line)
        in_quotes = _ends_in_quoted_field(line, in_quotes)
        if not in_quotes:
            if record := _strip_line_ending(b"".join(buffered_lines)):
                yield record.decode(errors="replace")
            buffered_lines = []
    if buffered_lines:
        yield None


def _ends_in_quoted_field(line: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in line:
        return starts_in_quotes
    return bool(_UNCLOSED_QUOTE_PATTERN.fullmatch(b'"' * starts_in_quotes + line))


def _strip_line_ending(text: bytes) -> bytes:
    return text.removesuffix(b"\n").removesuffix(b"\r")
