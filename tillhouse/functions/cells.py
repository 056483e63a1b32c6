"""Parse raw string cells into typed values. Unparseable values become null."""

from collections.abc import Sequence

from tillhouse.functions import to_sql_literals

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts are more lenient than these patterns: they parse '12d' as 12 and '2024' as a date.
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_SHORT_INTEGER = r"\A-?+[0-9]{1,18}+\z"
_ZERO_MANTISSA = r"\A[^1-9eE]*+(?:[eE]|\z)"
# A 64-bit integer has at most 19 significant digits, and a decimal cast would round extra digits.
_OVER_19_DIGITS = r"\A[^1-9eE]*+[1-9](?:\.?+[0-9]){18}[0.]*+[1-9]"
_MONTH_FIRST_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_SLASHED_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def text(cell: str) -> str:
    """Return the cell unchanged, or null if it is a missing-value marker."""
    return (
        f"CASE WHEN {cell} NOT IN ({to_sql_literals(*MISSING_MARKERS)}) THEN {cell} END"
    )


def number(cell: str) -> str:
    """Parse a double with an optional sign, decimal point, exponent and surrounding spaces.

    An exponent beyond the range of a double yields infinity; see `amounts.finite`.
    """
    return f"CASE WHEN {cell} RLIKE {to_sql_literals(_NUMBER)} THEN try_cast({cell} AS double) END"


def whole_number(cell: str) -> str:
    """Parse a 64-bit integer in any notation (7, 7.0, 0.7e1); null for non-integers like 7.5."""
    decimal = f"try_cast({cell} AS decimal(38, 19))"
    return f"""CASE
        WHEN {cell} RLIKE {to_sql_literals(_SHORT_INTEGER)} THEN try_cast({cell} AS bigint)
        WHEN NOT {cell} RLIKE {to_sql_literals(_NUMBER)} THEN NULL
        WHEN {cell} RLIKE {to_sql_literals(_ZERO_MANTISSA)} THEN 0
        WHEN abs(try_cast({cell} AS double)) < 1 OR {cell} RLIKE {to_sql_literals(_OVER_19_DIGITS)} THEN NULL
        WHEN {decimal} % 1 = 0 THEN try_cast({decimal} AS bigint) END"""


def parse_date(cell: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse a valid calendar date in M/d/yyyy or yyyy-MM-dd format.

    `extra_formats` are Spark datetime patterns for point-of-sale systems that use other formats.
    They are tried first, so 'd/M/yyyy' parses a day-first export.
    """
    default_expr = f"""try_cast(CASE
        WHEN {cell} RLIKE {to_sql_literals(_MONTH_FIRST_DATE)}
            THEN substr({cell}, -4) || '-' || replace(substring_index({cell}, '/', 2), '/', '-')
        WHEN {cell} RLIKE {to_sql_literals(_ISO_DATE)} THEN {cell} END AS date)"""
    extra_exprs = [
        f"date(try_to_timestamp({cell}, {to_sql_literals(fmt)}))"
        for fmt in extra_formats
    ]
    return f"coalesce({', '.join([*extra_exprs, default_expr])})"


def swap_day_and_month(cell: str) -> str:
    """Swap the first two fields of a slash-separated date, leaving other values unchanged."""
    return f"regexp_replace({cell}, {to_sql_literals(_SLASHED_DATE)}, '$2/$1/$3')"
