"""Column-level rules of the sales model, as Spark SQL expressions.

Each function takes and returns SQL strings, so the same rule works in `select`, `where` and
`spark.sql`, runs in generated JVM code, and is sent to the JVM in a single call.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def to_sql_literals(*values: str) -> str:
    """Format the values as escaped, comma-separated SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def all_not_null(*columns: str) -> str:
    """Return a predicate that is true when all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
