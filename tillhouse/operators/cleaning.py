"""Parse raw string columns into typed, hashed sales records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import cells, identity
from tillhouse.functions.amounts import finite
from tillhouse.schema import RECORD_TYPES


def clean_records(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the 17 record columns to their types and add `row_hash` and `fractional_quantity`.

    Other columns pass through, and no row is dropped. `fractional_quantity` flags a numeric but
    non-integer quantity: it becomes null like any invalid value, but would lose part of a sale.
    """
    passthrough_columns = [
        f"`{column}`" for column in raw.columns if column not in RECORD_TYPES
    ]
    parsers = {
        "string": cells.text,
        "double": cells.number,
        "bigint": cells.whole_number,
        "date": lambda cell: cells.parse_date(cell, date_formats),
    }
    parsed = raw.selectExpr(
        *passthrough_columns,
        *(
            f"{parsers[dtype](column)} AS {column}"
            for column, dtype in RECORD_TYPES.items()
        ),
        "quantity AS _quantity_cell",
    )
    typed = parsed.selectExpr(
        *passthrough_columns,
        *(
            f"{finite(column)} AS {column}" if dtype == "double" else column
            for column, dtype in RECORD_TYPES.items()
        ),
        f"""quantity IS NULL AND {finite(cells.number("_quantity_cell"))} IS NOT NULL
            AS fractional_quantity""",
    )
    return typed.selectExpr("*", f"{identity.row_hash()} AS row_hash")
