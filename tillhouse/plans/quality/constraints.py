"""Warehouse table constraints and their enforcement before publishing."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions import to_sql_literals
from tillhouse.operators.constraints import Constraints, count_violations
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

BRONZE_CONSTRAINTS = Constraints(
    not_null=("row_hash", "extracted_at"), unique=(("row_hash",),)
)
PRODUCT_LINE_CONSTRAINTS = Constraints(
    not_null=("product_line_key", "product_line_name", "created_at"),
    unique=(("product_line_key",), ("product_line_name",)),
)
BRANCH_CONSTRAINTS = Constraints(
    not_null=(
        "branch_key",
        "branch_code",
        "city",
        "valid_from",
        "is_current",
        "created_at",
    ),
    unique=(("branch_key",), ("branch_code", "valid_from")),
)
FACT_CONSTRAINTS = Constraints(
    not_null=(
        "sales_key",
        "row_hash",
        "product_line_key",
        "branch_key",
        "txn_date",
        "loaded_at",
    ),
    unique=(("sales_key",), ("row_hash",)),
    foreign_keys=("product_line_key", "branch_key"),
)

_CHECK_RESULT_SCHEMA = "table_name string, rule string, column_names string, violating_rows bigint, passed boolean"


def check_constraints(
    tables: Mapping[str, tuple[DataFrame, Constraints]],
    parent_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one result row per table and constraint.

    `parent_tables` maps each foreign key to the table it references.
    """
    checks = [
        count_violations(df, constraints, parent_tables).selectExpr(
            f"{to_sql_literals(name)} AS table_name",
            "*",
            "violating_rows = 0 AS passed",
        )
        for name, (df, constraints) in tables.items()
    ]
    return reduce(DataFrame.union, checks)


def publish_valid_tables(
    warehouse: Warehouse,
    candidates: Mapping[str, tuple[DataFrame, Constraints]],
    parent_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Publish the candidate tables that satisfy all their constraints and log any violations.

    Returns the results of `check_constraints`.
    """
    results = check_constraints(candidates, parent_tables).collect()

    written_tables = []
    for name, (df, _) in candidates.items():
        violations = [
            f"{row.rule}({row.column_names}) in {row.violating_rows} rows"
            for row in results
            if row.table_name == name and not row.passed
        ]
        if violations:
            logger.error(
                "Refused to publish %s, which breaks %s", name, ", ".join(violations)
            )
        else:
            written_tables.append(warehouse.write(name, df))
    if written_tables:
        warehouse.latest().replacing(*written_tables).publish()

    return create_literal_df(
        warehouse.spark, [row.asDict() for row in results], _CHECK_RESULT_SCHEMA
    )
