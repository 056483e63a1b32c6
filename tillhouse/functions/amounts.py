"""Exact arithmetic on amounts and ratings.

Values are stored as doubles but represent decimals with scale 4. Summing them as decimals makes
results independent of partitioning and row order. NaN and infinity are treated as null.

Magnitudes of 1e28 or more could overflow a decimal sum, so they are summed separately as doubles.
A sum is therefore an *amount struct* with two fields: `vast`, the overflow part (zero except for
extreme outliers, null if no amounts were summed), and `exact`, the decimal part. Amount structs
sort by value, with empty sums first.
"""

from collections.abc import Iterable

DECIMAL_PLACES = 4
_SCALE_FACTOR = 10**DECIMAL_PLACES
_UNIT = f"{1 / _SCALE_FACTOR:.{DECIMAL_PLACES}f}"
_INTEGER_DIGITS = 28


def finite(value: str) -> str:
    """Return the double, or null if it is NaN or infinite."""
    return f"CASE WHEN abs({value}) < double('infinity') THEN {value} END"


def exact(value: str) -> str:
    """Cast a double to a decimal with scale 4, rounding half away from zero; null on overflow."""
    return f"try_cast({value} AS decimal({_INTEGER_DIGITS + DECIMAL_PLACES}, {DECIMAL_PLACES}))"


def overflow_part(value: str) -> str:
    """Return the double if it overflows `exact`, zero if it fits, or null if it is not finite."""
    return (
        f"CASE WHEN abs({value}) < 1e{_INTEGER_DIGITS} THEN 0D ELSE {finite(value)} END"
    )


def to_scaled_units(value: str) -> str:
    """Convert a double to an integer number of ten-thousandths.

    Casting a double to a decimal goes through a string. Nearly all amounts have at most four
    decimal places, and for those plain arithmetic gives the same result at half the cost.
    """
    return f"""CASE WHEN {_needs_no_rounding(value)}
        THEN CAST(CAST(rint({value} * {_SCALE_FACTOR}) AS bigint) AS decimal(38, 0))
        ELSE CAST({exact(value)} * {_SCALE_FACTOR} AS decimal(38, 0)) END"""


def at_four_places(value: str) -> str:
    """Round to four decimal places, keeping the double type, for comparisons and statistics."""
    return f"""CASE WHEN {_needs_no_rounding(value)} THEN {value}
        ELSE coalesce(double({exact(value)}), {finite(value)}) END"""


def amount_struct(exact_expr: str, overflow_expr: str = "0D") -> str:
    return f"named_struct('vast', {overflow_expr}, 'exact', {exact_expr})"


def exact_sum(value: str) -> str:
    """Return an aggregate that sums the amounts into an amount struct."""
    return amount_struct(
        f"coalesce(sum({to_scaled_units(value)}) * {_UNIT}, 0)",
        f"sum({overflow_part(value)})",
    )


def amount_count(value: str) -> str:
    """Return an aggregate that counts the amounts included in `exact_sum`."""
    return f"count({finite(value)})"


def sum_amount_structs(amount: str, clause: str = "") -> str:
    """Return an aggregate that sums amount structs. `clause` may be an OVER or FILTER clause."""
    return amount_struct(
        f"sum(({amount}).exact) {clause}", f"sum(({amount}).vast) {clause}"
    )


def build_sum_exprs(
    dtypes: Iterable[tuple[str, str]], columns: Iterable[str]
) -> dict[str, str]:
    """Build a sum expression for each column, supporting both amount structs and numeric types."""
    struct_columns = {name for name, dtype in dtypes if dtype.startswith("struct")}
    return {
        name: sum_amount_structs(name) if name in struct_columns else f"sum({name})"
        for name in columns
    }


def amount_or_zero(amount: str) -> str:
    return amount_struct(
        f"coalesce(({amount}).exact, 0)", f"coalesce(({amount}).vast, 0)"
    )


def times(amount: str, factor: str | int) -> str:
    return amount_struct(f"({amount}).exact * {factor}", f"({amount}).vast * {factor}")


def subtract_amounts(left: str, right: str) -> str:
    return amount_struct(
        *(f"({left}).{field} - ({right}).{field}" for field in ("exact", "vast"))
    )


def round_to_cents(amount: str) -> str:
    """Round an amount struct to two decimal places, half away from zero."""
    return amount_struct(f"round(({amount}).exact, 2)", f"({amount}).vast")


def amount_to_double(amount: str) -> str:
    """Convert an amount struct to a double, or null for an empty sum."""
    return f"(({amount}).vast + double(({amount}).exact))"


def to_rounded_double(amount: str) -> str:
    return amount_to_double(round_to_cents(amount))


def ratio(dividend: str, divisor: str) -> str:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return f"try_divide(double({dividend}), double({divisor}))"


def rounded_ratio(dividend: str, divisor: str, places: int = 2) -> str:
    """Divide two exact numbers and round once, half away from zero.

    Spark already rounds decimal quotients to six places, so double rounding would turn 0.0049996
    into 0.01. Subtracting the remainder first makes the division exact, and a quotient truncated
    to `places + 1` decimal places still rounds correctly.
    """
    scale_factor = 10 ** (places + 1)
    numerator = (
        f"CAST(({dividend}) * {scale_factor}BD AS decimal(38, {DECIMAL_PLACES}))"
    )
    denominator = f"nullif(CAST({divisor} AS decimal(38, {DECIMAL_PLACES})), 0)"
    return f"double(round(({numerator} - {numerator} % {denominator}) / {denominator} / {scale_factor}, {places}))"


def rounded_amount_ratio(dividend: str, divisor: str, places: int = 2) -> str:
    """Compute `rounded_ratio` for two amount structs."""
    return f"""IF(({dividend}).vast = 0 AND ({divisor}).vast = 0,
        {rounded_ratio(f"({dividend}).exact", f"({divisor}).exact", places)},
        round({ratio(amount_to_double(dividend), amount_to_double(divisor))}, {places}))"""


def _needs_no_rounding(value: str) -> str:
    rounded = f"rint({value} * {_SCALE_FACTOR}) / {_SCALE_FACTOR}"
    return f"abs({value}) < 1e10 AND {rounded} = {value}"
