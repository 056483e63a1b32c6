"""Order-dependent operations on groups that are too large for one task.

Spark processes each window partition in a single task. These operators instead window over
*blocks*, contiguous ranges of a group, and combine the results using one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import amount_to_double, amount_struct

KEY_BLOCK_BITS = 16


def key_block_expr(unique_key: str) -> str:
    """Return SQL that maps a unique integer key to ordered blocks of at most 65,536 rows."""
    return f"shiftright({unique_key}, {KEY_BLOCK_BITS})"


def with_running_totals(
    df: DataFrame,
    levels: Sequence[Sequence[str]],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each expression in `totals`.

    `levels[0]` lists the grouping columns and may be empty. Each subsequent level splits the
    previous one into blocks. Rows are sorted by those levels and then by `order`, which must have
    no ties. Level columns and summed values must not be null.
    """
    block_cols = [column for level in levels for column in level]
    window = f"({_window(block_cols, order)} ROWS UNBOUNDED PRECEDING)"
    sum_exprs = {name: f"sum({expr}) OVER {window}" for name, expr in totals.items()}
    within_block = df.select("*", *alias_exprs(**sum_exprs))
    if len(levels) == 1:
        return within_block

    block_sums = df.groupBy(*block_cols).agg(
        *alias_exprs(**{f"_{name}": f"sum({expr})" for name, expr in totals.items()})
    )
    cumulative_block_sums = with_running_totals(
        block_sums, levels[:-1], levels[-1], {name: f"_{name}" for name in totals}
    )
    block_offsets = cumulative_block_sums.selectExpr(
        *block_cols, *(f"{name} - _{name} AS _before_{name}" for name in totals)
    )
    return within_block.join(block_offsets, block_cols).selectExpr(
        *df.columns, *(f"_before_{name} + {name} AS {name}" for name in totals)
    )


def with_previous_value(
    df: DataFrame,
    levels: Sequence[Sequence[str]],
    order: Sequence[str],
    column: str,
    name: str,
) -> DataFrame:
    """Add `name`, the value of `column` in the group's previous row (null for the first row).

    See `with_running_totals` for `levels` and `order`. The values must not be null.
    """
    block_cols = [key for level in levels for key in level]
    within_block = df.selectExpr(
        "*", f"lag({column}) OVER ({_window(block_cols, order)}) AS {name}"
    )
    if len(levels) == 1:
        return within_block

    last_values = df.groupBy(*block_cols).agg(
        *alias_exprs(**{column: f"max_by({column}, struct({', '.join(order)}))"})
    )
    lagged_blocks = with_previous_value(
        last_values, levels[:-1], levels[-1], column, name
    )
    boundary_values = lagged_blocks.selectExpr(*block_cols, f"{name} AS _carried")
    return within_block.join(boundary_values, block_cols).selectExpr(
        *df.columns, f"coalesce({name}, _carried) AS {name}"
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key. `order` takes SQL sort terms such as 'record_id DESC'.

    Spark applies the limit both before and after the shuffle, so even a heavily duplicated key
    shuffles only one row per task.
    """
    ranked = df.selectExpr(
        "*", f"row_number() OVER ({_window(key_cols, order)}) AS _place"
    )
    return ranked.filter("_place = 1").drop("_place")


def compute_exact_medians(
    counts: DataFrame, group_col: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's `median` as a double from its distinct amounts and their frequencies.

    Per-block counts identify the blocks that contain the median, and only those are sorted. A block
    spans one whole unit, so at four decimal places it has at most 10,000 rows.
    """
    block_cols = [group_col, "block"]
    # A range of values contains the median if at most half of the group lies on either side of it.
    contains_median = "2 * (through - n) <= size AND 2 * through >= size"
    floor_expr = amount_struct(f"floor({value_col}.exact)", f"{value_col}.vast")
    value_counts = counts.selectExpr(
        group_col, value_col, f"{weight_col} AS n", f"{floor_expr} AS block"
    )
    midpoint = [
        f"(min({value_col}).{field} + max({value_col}).{field}) / 2"
        for field in ("exact", "vast")
    ]
    median_blocks = (
        value_counts.groupBy(*block_cols)
        .agg(*alias_exprs(n="sum(n)"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({_window([group_col], ['block'])}) AS through",
            f"sum(n) OVER (PARTITION BY {group_col}) AS size",
        )
        .filter(contains_median)
        .selectExpr(*block_cols, "through - n AS below", "size")
    )
    return (
        value_counts.join(median_blocks, block_cols)
        .selectExpr(
            "*", f"below + sum(n) OVER ({_window(block_cols, [value_col])}) AS through"
        )
        .filter(contains_median)
        .groupBy(group_col)
        .agg(*alias_exprs(median=amount_to_double(amount_struct(*midpoint))))
    )


def _window(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"{partition_by}ORDER BY {', '.join(order)}"
