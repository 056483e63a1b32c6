"""Detect and normalize raw feed dates that are not in month-first format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import cells, alias_exprs
from tillhouse.operators.joins import skew_safe_join


def with_iso_dates(feed: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Rewrite dates that match `date_formats` as yyyy-MM-dd, leaving other values unchanged."""
    iso_date = (
        f"coalesce(string({cells.parse_date('txn_date', date_formats)}), txn_date)"
    )
    return feed.withColumn("txn_date", expr(iso_date)) if date_formats else feed


def infer_date_orders(feed: DataFrame) -> DataFrame:
    """Infer each delivery's `date_order`: day-first if more of its dates parse that way."""
    count_exprs = alias_exprs(
        month_first_days=f"count({cells.parse_date('txn_date')})",
        day_first_days=f"count({cells.parse_date(cells.swap_day_and_month('txn_date'))})",
    )
    order_expr = "IF(day_first_days > month_first_days, 'day_first', 'month_first') AS date_order"
    return feed.groupBy("delivered_at").agg(*count_exprs).selectExpr("*", order_expr)


def normalize_to_month_first(feed: DataFrame, date_orders: DataFrame) -> DataFrame:
    """Swap day and month in the slash-separated dates of day-first deliveries."""
    date_expr = f"IF(date_order = 'day_first', {cells.swap_day_and_month('txn_date')}, txn_date)"
    joined = skew_safe_join(
        feed, date_orders.select("delivered_at", "date_order"), "delivered_at"
    )
    return joined.withColumn("txn_date", expr(date_expr)).select(feed.columns)
