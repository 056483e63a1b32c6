"""Publish the standard reports together as tables and CSV exports."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import overflow_part
from tillhouse.plans.reports.standard import REPORTS, Report
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Release, StoredTable, Warehouse


def table_name(report_name: str) -> str:
    return f"report_{report_name}"


def export_name(report_name: str) -> str:
    return f"export_{report_name}"


def publish_report_pack(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> Release:
    """Compute each report once, store and export it, and atomically replace the previous pack."""

    def write_report(name: str, report: Report) -> list[StoredTable]:
        report_df = report.rows(*(tables[table.name] for table in report.reads))
        stored = warehouse.write(table_name(name), report_df)
        return [
            stored,
            warehouse.export(export_name(name), report.sort(warehouse.read(stored))),
        ]

    outputs = run_concurrently(
        warehouse.spark, *(partial(write_report, *entry) for entry in REPORTS.items())
    )
    return (
        warehouse.latest()
        .replacing(*(table for pair in outputs for table in pair))
        .publish()
    )


def compute_control_totals(release: Release) -> DataFrame:
    """Compute each export's row count and control column sum from its CSV files."""
    totals = [
        release.read(export_name(name)).selectExpr(
            f"'{name}' AS report_name",
            "count(*) AS row_count",
            f"""double(coalesce(sum(try_cast({report.control} AS decimal(38, 10))), 0))
                + sum({overflow_part(report.control)}) AS control_total""",
        )
        for name, report in REPORTS.items()
    ]
    return reduce(DataFrame.union, totals)
