"""Schemas for the sales record and the warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its columns with their Spark types, in stored order."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


# Schema of a cleaned invoice line item.
RECORD_TYPES = {
    "invoice_id": "string",
    "branch": "string",
    "city": "string",
    "customer_type": "string",
    "gender": "string",
    "product_line": "string",
    "unit_price": "double",
    "quantity": "bigint",
    "tax_5_percent": "double",
    "total": "double",
    "txn_date": "date",
    "txn_time": "string",
    "payment": "string",
    "cogs": "double",
    "gross_margin_percentage": "double",
    "gross_income": "double",
    "rating": "double",
}
RECORD_COLUMNS = list(RECORD_TYPES)

# Accepted till export header names for each record column.
HEADER_ALIASES = {
    "invoice_id": ("Invoice ID", "invoice_id"),
    "branch": ("Branch", "branch"),
    "city": ("City", "city"),
    "customer_type": ("Customer type", "customer_type"),
    "gender": ("Gender", "gender"),
    "product_line": ("Product line", "product_line"),
    "unit_price": ("Unit price", "unit_price"),
    "quantity": ("Quantity", "quantity"),
    "tax_5_percent": ("Tax 5%", "tax_5_percent"),
    "total": ("Total", "Sales", "total"),
    "txn_date": ("Date", "date"),
    "txn_time": ("Time", "time"),
    "payment": ("Payment", "payment"),
    "cogs": ("cogs",),
    "gross_margin_percentage": ("gross margin percentage", "gross_margin_percentage"),
    "gross_income": ("gross income", "gross_income"),
    "rating": ("Rating", "rating"),
}

LANDING_ARCHIVE = Table(
    "landing_files",
    {"file_path": "string", "delivered_at": "timestamp", "file_text": "string"},
)

FEED = Table(
    "till_feed",
    {
        "record_id": "bigint",
        "delivered_at": "timestamp",
        **dict.fromkeys(RECORD_TYPES, "string"),
    },
)

BRONZE = Table(
    "bronze_sales_raw",
    {"row_hash": "string", **RECORD_TYPES, "extracted_at": "timestamp"},
)

PRODUCT_LINES = Table(
    "silver_dim_product_line",
    {
        "product_line_key": "bigint",
        "product_line_name": "string",
        "created_at": "timestamp",
    },
)

BRANCHES = Table(
    "silver_dim_branch",
    {
        "branch_key": "bigint",
        "branch_code": "string",
        "city": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "int",
        "created_at": "timestamp",
    },
)

FACTS = Table(
    "silver_fact_sales",
    {
        "sales_key": "bigint",
        "row_hash": "string",
        "invoice_id": "string",
        "product_line_key": "bigint",
        "branch_key": "bigint",
        "txn_date": "date",
        "txn_time": "string",
        "unit_price": "double",
        "quantity": "bigint",
        "tax_5_percent": "double",
        "total": "double",
        "cogs": "double",
        "gross_income": "double",
        "rating": "double",
        "payment": "string",
        "customer_type": "string",
        "gender": "string",
        "loaded_at": "timestamp",
    },
)

# Landing files the warehouse has processed, with each file's batch and the reason if not loaded.
LOADED_FILES = Table(
    "loaded_files",
    {
        "file_path": "string",
        "file_bytes": "bigint",
        "modified_at": "timestamp",
        "batch_at": "timestamp",
        "reason": "string",
    },
)

# Loaded batches, with the fields that identify each one and the load watermark after it.
LOADED_BATCHES = Table(
    "loaded_batches",
    {
        "batch_at": "timestamp",
        "record_count": "bigint",
        "digest": "bigint",
        "loaded_through": "timestamp",
    },
)

FACT_HASHES = Table(
    "fact_hashes", {"fingerprint": "bigint", "row_hash": "string", "txn_date": "date"}
)

# Per write and dimension key pair: max sales key, row count and violations per data quality rule.
FACT_TALLIES = Table(
    "fact_tallies",
    {
        "product_line_key": "bigint",
        "branch_key": "bigint",
        "sales_key": "bigint",
        "fact_rows": "bigint",
        "bad_dates": "bigint",
        "critical_nulls": "bigint",
        "negative_money": "bigint",
        "nonpositive_quantity": "bigint",
        "rating_range": "bigint",
    },
)

MIGRATED_BRANCHES = Table("migrated_dim_branch", BRANCHES.types)
MIGRATED_FACTS = Table("migrated_fact_sales", {**FACTS.types, "txn_date": "string"})

SILVER_TABLES = (PRODUCT_LINES, BRANCHES, FACTS)
WAREHOUSE_TABLES = (BRONZE, *SILVER_TABLES)
BOOKKEEPING_TABLES = (LOADED_FILES, LOADED_BATCHES, FACT_HASHES, FACT_TALLIES)
