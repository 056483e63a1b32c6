"""The row hash that identifies a sale across deliveries.

Any change to the hash input would make every stored sale look new, so tests pin it.
"""

from tillhouse.functions.amounts import at_four_places
from tillhouse.schema import FACTS


def row_hash() -> str:
    """Hash a cleaned record's invoice, branch, product line, date, time and total with SHA-256."""
    return f"""sha2(concat_ws('|',
        coalesce(invoice_id, 'nan'),
        coalesce(branch, 'nan'),
        coalesce(product_line, 'nan'),
        coalesce(string(txn_date), '<NA>'),
        coalesce(txn_time, 'nan'),
        coalesce({format_plain_decimal("total")}, 'nan')), 256)"""


def fact_digest() -> str:
    """Return a 64-bit hash of all fact columns, with dates as strings and amounts at scale 4."""
    normalizers = {"date": lambda column: f"string({column})", "double": at_four_places}
    values = [
        normalizers.get(dtype, str)(column) for column, dtype in FACTS.types.items()
    ]
    # xxhash64 skips nulls: without the flags, moving a value to an adjacent null column collides.
    return f"xxhash64({', '.join(f'isnull({value}), {value}' for value in values)})"


def format_plain_decimal(value: str) -> str:
    """Format a finite double as its shortest decimal, with a fractional digit and no exponent.

    A string cast does this for typical magnitudes. For the rest, search for the fewest digits that
    round-trip to the same double, since before Java 19 the JVM prints 2e23 as 1.9999999999999998E23.
    """
    magnitude = f"abs({value})"
    candidates = f"""filter(
        transform(sequence(0, 16), places -> format_string('%.' || places || 'e', {magnitude})),
        spelling -> double(spelling) = {magnitude})"""
    digits = "replace(substring_index(spelling, 'e', 1), '.')"
    point_pos = "(int(substring_index(spelling, 'e', -1)) + 1)"
    plain_decimal = f"""CASE
        WHEN {point_pos} <= 0 THEN '0.' || repeat('0', -{point_pos}) || {digits}
        WHEN {point_pos} >= length({digits}) THEN rpad({digits}, {point_pos}, '0') || '.0'
        ELSE overlay({digits}, '.', {point_pos} + 1, 0) END"""
    return f"""CASE
        WHEN {magnitude} >= 1e7 OR ({magnitude} > 0 AND {magnitude} < 1e-3)
        THEN IF({value} < 0, '-', '') || transform({candidates}, spelling -> {plain_decimal})[0]
        ELSE string({value}) END"""
