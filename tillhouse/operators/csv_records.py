"""Parse raw CSV records and map them to the declared columns using each file's header."""

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs, to_sql_literals
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schema import HEADER_ALIASES, RECORD_COLUMNS
from tillhouse.sources.csv_blocks import QUOTED_CONTENT_PATTERN

_CELL = rf',("{QUOTED_CONTENT_PATTERN}"(?![^,])|[^,]*+)'
_QUOTED_CELL = rf'\A"{QUOTED_CONTENT_PATTERN}"\z'


def split_cells(raw_df: DataFrame) -> DataFrame:
    """Parse `csv_blocks.read_record_texts` output into `file_path`, `is_header` and `cells`."""
    return raw_df.selectExpr(
        "file_path", "is_header", f"{_parse_cells('record')} AS cells"
    )


def detect_layouts(records: DataFrame, files: DataFrame) -> DataFrame:
    """Detect each file's column layout and check whether the file is readable.

    Adds `header_cells`, `missing_columns`, `doubled_columns`, `extra_headers`, `long_records` and
    `readable`; `reason`, which is null for a readable file; and `positions`, the cell index of
    each record column. A file without records has an empty header.
    """
    headers = records.filter("is_header").selectExpr("file_path", "cells AS header")
    width_counts = records.groupBy(
        "file_path", *alias_exprs(width="array_size(cells)")
    ).count()
    file_stats = (
        headers.join(width_counts, "file_path")
        .groupBy("file_path", "header")
        .agg(
            *alias_exprs(
                long_records="sum(IF(width > size(header), count, 0))",
                unclosed="bool_or(width IS NULL)",
            )
        )
    )

    alias_pairs = [
        to_sql_literals(alias, column)
        for column, aliases in HEADER_ALIASES.items()
        for alias in aliases
    ]
    canonical_name = f"try_element_at(map({', '.join(alias_pairs)}), cell)"

    def matching_columns_expr(count_condition: str) -> str:
        return f"""array_join(filter(array({to_sql_literals(*sorted(RECORD_COLUMNS))}),
            wanted -> size(filter(names, name -> name = wanted)) {count_condition}), ',')"""

    return (
        files.join(file_stats, "file_path", "left")
        .select(
            *files.columns,
            "unclosed",
            *alias_exprs(
                header="coalesce(header, array())",
                long_records="coalesce(long_records, 0)",
            ),
        )
        .selectExpr("*", f"transform(header, cell -> {canonical_name}) AS names")
        .select(
            *files.columns,
            "unclosed",
            *alias_exprs(
                header_cells="bigint(size(header))",
                missing_columns=matching_columns_expr("= 0"),
                doubled_columns=matching_columns_expr("> 1"),
                extra_headers=f"array_join(filter(header, cell -> {canonical_name} IS NULL), '|')",
                long_records="long_records",
                positions=f"""transform(array({to_sql_literals(*RECORD_COLUMNS)}),
                    wanted -> int(array_position(names, wanted)) - 1)""",
            ),
        )
        .selectExpr(
            "* EXCEPT (unclosed)",
            """IF(unclosed, 'a quote is never closed', nullif(concat_ws('; ',
                IF(header_cells = 0, 'no header', NULL),
                'missing columns ' || nullif(missing_columns, ''),
                'doubled columns ' || nullif(doubled_columns, ''),
                nullif(long_records, 0) || ' records longer than the header'), '')) AS reason""",
        )
        .selectExpr("*", "reason IS NULL AS readable")
    )


def conform_records(
    records: DataFrame, layouts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the records of readable files as `file_path`, `extra_cols` and 17 raw text columns."""
    readable_layouts = layouts.filter("readable").select(
        "file_path", "positions", *extra_cols
    )
    cell_exprs = {
        column: f"get(cells, positions[{index}])"
        for index, column in enumerate(RECORD_COLUMNS)
    }
    joined = skew_safe_join(
        records.filter("NOT is_header"), readable_layouts, "file_path"
    )
    return joined.select("file_path", *extra_cols, *alias_exprs(**cell_exprs))


def _parse_cells(record_col: str) -> str:
    return f"""CASE WHEN NOT contains({record_col}, '"') THEN split({record_col}, ',')
        ELSE transform(
            regexp_extract_all(',' || {record_col}, {to_sql_literals(_CELL)}, 1),
            cell -> IF(startswith(cell, '"') AND cell RLIKE {to_sql_literals(_QUOTED_CELL)},
                replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)) END"""
