"""Builders for small test tables. All sales, branches and cities are synthetic."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse import schema
from tillhouse.schema import Table

HEADER = (
    "Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,"
    "Date,Time,Payment,cogs,gross margin percentage,gross income,Rating"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def utc_timestamp(month: int, day: int = 1, year: int = 2024) -> datetime:
    """Return 02:30 UTC on the given date, which is still the previous day in western time zones."""
    return datetime(year, month, day, 2, 30, tzinfo=UTC)


_DEFAULT_SALE = {
    "branch": "A",
    "city": "Northport",
    "customer_type": "Member",
    "gender": "Female",
    "product_line": "Food",
    "unit_price": 10.0,
    "quantity": 2,
    "tax_5_percent": 1.0,
    "total": 21.0,
    "txn_date": date(2023, 1, 5),
    "txn_time": "13:08",
    "payment": "Cash",
    "cogs": 20.0,
    "gross_margin_percentage": 4.7619,
    "gross_income": 1.0,
    "rating": 7.0,
}
_DEFAULTS = {
    **_DEFAULT_SALE,
    "product_line_key": 1,
    "product_line_name": "Food",
    "branch_key": 1,
    "branch_code": "A",
    "valid_from": utc_timestamp(1, year=2022),
    "valid_to": None,
    "is_current": 1,
    "created_at": utc_timestamp(1, year=2022),
    "loaded_at": utc_timestamp(2, year=2023),
    "extracted_at": utc_timestamp(2),
    "delivered_at": utc_timestamp(3),
}


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling omitted columns with valid defaults or sequential ids."""

    def resolve_value(row: dict, row_number: int, column: str):
        generated_ids = {
            "record_id": row_number,
            "sales_key": row_number,
            "row_hash": f"hash-{row_number}",
            "invoice_id": f"I-{row_number}",
        }
        value = {**_DEFAULTS, **generated_ids, **row}[column]
        return (
            str(value)
            if value is not None and table.types[column] == "string"
            else value
        )

    assert all(set(row) <= set(table.types) for row in rows)
    return pa.table(
        {
            column: pa.array(
                [
                    resolve_value(row, row_number, column)
                    for row_number, row in enumerate(rows, 1)
                ],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in table.types.items()
        }
    )


def make_df(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, list(rows)))


def write_data_dir(data_dir: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in vars(schema).values():
        if isinstance(table, Table):
            arrow_table = make_arrow_table(table, rows_by_table.get(table, []))
            pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def make_csv_line(invoice_id: str, **overrides) -> str:
    """Build a CSV record in `HEADER` order. Values are written as given, without quoting."""
    return ",".join([invoice_id, *map(str, {**_DEFAULT_SALE, **overrides}.values())])


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)
