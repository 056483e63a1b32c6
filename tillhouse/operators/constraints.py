"""Not-null, unique and foreign-key constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions import all_not_null, to_sql_literals


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. A foreign key column has the same name in the referenced table."""

    not_null: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[str, ...] = ()


def count_violations(
    df: DataFrame, constraints: Constraints, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per constraint with `rule`, `column_names` and `violating_rows`.

    `parent_tables` maps each foreign key to the table it references. As in SQL, a row with a null
    in the constrained columns violates neither a unique nor a foreign-key constraint.
    """

    def count_by(*columns: str) -> DataFrame:
        return df.filter(all_not_null(*columns)).groupBy(*columns).count()

    def summarize(
        rule: str, columns: tuple[str, ...], violations: DataFrame
    ) -> DataFrame:
        return violations.selectExpr(
            f"{to_sql_literals(rule)} AS rule",
            f"{to_sql_literals(','.join(columns))} AS column_names",
            "coalesce(sum(count), 0) AS violating_rows",
        )

    required = constraints.not_null
    summaries = [
        df.selectExpr(
            *(f"count_if({column} IS NULL) AS {column}" for column in required)
        )
        .unpivot([], list(required), "column_names", "violating_rows")
        .selectExpr("'not_null' AS rule", "*")
    ]
    for columns in constraints.unique:
        summaries.append(
            summarize("unique", columns, count_by(*columns).filter("count > 1"))
        )
    for key in constraints.foreign_keys:
        orphans = count_by(key).join(parent_tables[key], key, "left_anti")
        summaries.append(summarize("foreign_key", (key,), orphans))
    return reduce(DataFrame.unionByName, summaries)
