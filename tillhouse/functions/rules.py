"""Row-level data quality rules, shared by the validation suite, audits and streaming monitor.

Each predicate is true for a violating row and is never null. A null measure is not a violation.
"""

from tillhouse.functions import all_not_null
from tillhouse.functions.amounts import finite

MONEY_COLUMNS = ("unit_price", "tax_5_percent", "total", "cogs", "gross_income")
CRITICAL_COLUMNS = (
    "row_hash",
    "product_line_key",
    "branch_key",
    "txn_date",
    "loaded_at",
)

NEGATIVE_MONEY = f"coalesce(least({', '.join(map(finite, MONEY_COLUMNS))}) < 0, false)"
NONPOSITIVE_QUANTITY = "coalesce(quantity <= 0, false)"
INVALID_RATING = f"coalesce({finite('rating')} NOT BETWEEN 0 AND 10, false)"
CRITICAL_NULL = f"(NOT {all_not_null(*CRITICAL_COLUMNS)})"

# True for staged records that have every field required to load into the fact table.
ELIGIBLE = all_not_null("txn_date", "product_line", "branch", "city")


def has_malformed_date(stored_type: str) -> str:
    """Flag `txn_date` values without the yyyy-MM-dd layout, ignoring digit and calendar validity.

    A DATE value matches if and only if its year has four digits, so it needs no string cast.
    """
    if stored_type == "date":
        return "coalesce(txn_date NOT BETWEEN DATE '0000-01-01' AND DATE '9999-12-31', false)"
    return "coalesce(string(txn_date) NOT LIKE '____-__-__', false)"
