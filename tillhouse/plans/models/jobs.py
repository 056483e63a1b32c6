"""Modelling jobs that run on the warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.models import effects, forecast, segments
from tillhouse.schema import BRANCHES, FACTS, PRODUCT_LINES
from tillhouse.sources.tables import read_tables


def adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product line and branch ratings, each adjusted for the effect of the other."""
    return effects.compute_adjusted_ratings(
        *read_tables(spark, data_dir, FACTS, BRANCHES, PRODUCT_LINES)
    )


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sale's rating so that missing ratings can be imputed."""
    return effects.predict_ratings(*read_tables(spark, data_dir, FACTS, BRANCHES))


def customer_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sale's membership probability, to allocate sales of unknown customer type."""
    return effects.predict_membership(*read_tables(spark, data_dir, FACTS, BRANCHES))


def branch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branches into five segments by product line mix."""
    return segments.segment_branches(*read_tables(spark, data_dir, FACTS, BRANCHES))


def branch_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each branch's revenue forecast against actuals for the last four weeks."""
    return forecast.backtest_revenue(*read_tables(spark, data_dir, FACTS, BRANCHES))
