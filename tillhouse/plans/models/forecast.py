"""Top-down daily revenue forecast: chain-wide level and weekly seasonality, allocated to branches.

A single branch's daily revenue is too noisy to estimate seasonality, so chain totals are used.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import amount_to_double, amount_or_zero
from tillhouse.operators.joins import skew_safe_join
from tillhouse.plans.analysis.branches import compute_daily_revenue
from tillhouse.sources.scratch import materialize

RECENT_DAYS = 28

# All history is used, with each day's weight decaying exponentially at this half-life.
HALF_LIFE_DAYS = 140

# A branch with this many sales in four weeks weights its recent and full history equally.
CREDIBILITY_SALES = 100

# Chain-wide daily revenue is capped at this quantile so that outliers do not distort the forecast.
OUTLIER_QUANTILE = 0.98


def backtest_revenue(
    facts: DataFrame, branches: DataFrame, horizon: int = 28
) -> DataFrame:
    """Forecast the last `horizon` days from earlier data and return forecasts with actuals."""
    daily_revenue_df = materialize(compute_daily_revenue(facts, branches))
    last_day = daily_revenue_df.selectExpr("unix_date(max(txn_date))").first()[0] or 0
    start_date = f"date_from_unix_date({last_day - horizon + 1})"
    return (
        forecast_revenue(daily_revenue_df, start_date, horizon)
        .join(
            daily_revenue_df.filter(f"txn_date >= {start_date}"),
            ["branch_code", "txn_date"],
            "left",
        )
        .selectExpr(
            "branch_code",
            "txn_date",
            f"{amount_to_double(amount_or_zero('revenue'))} AS actual_revenue",
            "forecast_revenue",
        )
    )


def forecast_revenue(
    daily_revenue_df: DataFrame, start_date: str, horizon: int
) -> DataFrame:
    """Compute each known branch's `forecast_revenue` for `horizon` days from `start_date`.

    `daily_revenue_df` is the output of `branches.compute_daily_revenue`. `start_date` is a SQL date
    expression, and only rows before that date are used.
    """
    history_df = daily_revenue_df.filter(f"txn_date < {start_date}").select(
        "branch_code",
        "sales",
        *alias_exprs(
            revenue=amount_to_double("revenue"),
            age=f"datediff({start_date}, txn_date) - 1",
        ),
    )
    ages, chain_revenue = _collect_chain_revenue(history_df)
    weights = 0.5 ** (
        np.maximum(np.arange(len(chain_revenue)) - ages[0], 0) / HALF_LIFE_DAYS
    )
    clipped_revenue = np.clip(
        chain_revenue, 0, _compute_outlier_threshold(chain_revenue, weights)
    )
    factors = {
        "weight": weights,
        "damping": np.divide(
            clipped_revenue,
            chain_revenue,
            out=np.ones_like(chain_revenue),
            where=chain_revenue > 0,
        ),
        "recent_part": _compute_recent_revenue_ratios(clipped_revenue, weights),
    }
    factors_by_age = pa.table(
        {"age": ages, **{name: values[ages] for name, values in factors.items()}}
    )

    recent_filter = f"FILTER (WHERE age < {RECENT_DAYS})"
    branch_levels_df = (
        skew_safe_join(
            history_df,
            daily_revenue_df.sparkSession.createDataFrame(factors_by_age),
            "age",
        )
        .groupBy("branch_code")
        .agg(
            *alias_exprs(
                recent_revenue=f"coalesce(sum(revenue * damping) {recent_filter}, 0)",
                recent_sales=f"coalesce(sum(sales) {recent_filter}, 0)",
                past_revenue="sum(revenue * damping * weight)",
                past_sales="sum(sales * weight)",
                recent_part="max_by(recent_part, age)",
            )
        )
        .select(
            "branch_code",
            *alias_exprs(
                evidence="greatest(recent_sales, past_sales * recent_part)",
                trust=f"evidence / (evidence + {CREDIBILITY_SALES})",
                level=f"""(trust * recent_revenue + (1 - trust) * past_revenue * recent_part)
                    / {min(RECENT_DAYS, len(chain_revenue))}""",
            ),
        )
    )
    seasonality_expr = _array_literal(
        _compute_weekly_seasonality(clipped_revenue, weights)
    )
    return branch_levels_df.selectExpr(
        "*", f"explode(sequence(0, {horizon - 1})) AS ahead"
    ).select(
        "branch_code",
        *alias_exprs(
            txn_date=f"date_add({start_date}, ahead)",
            forecast_revenue=f"greatest(level, 0) * {seasonality_expr}[ahead % 7]",
        ),
    )


def _collect_chain_revenue(history_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the ages of days with sales and chain revenue per calendar day, both newest first."""
    ages, amounts = zip(
        *sorted(history_df.groupBy("age").sum("revenue").collect() or [(0, 0.0)])
    )
    return np.array(ages), np.bincount(ages, amounts)


def _compute_outlier_threshold(revenue: np.ndarray, weights: np.ndarray) -> float:
    weights = np.where(revenue > 0, weights, 0)
    if not weights.any():
        return 0.0
    return np.quantile(
        revenue, OUTLIER_QUANTILE, weights=weights, method="inverted_cdf"
    )


def _compute_recent_revenue_ratios(
    revenue: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the chain's recent revenue divided by its cumulative weighted revenue at each age."""
    cumulative_revenue = np.cumsum(revenue * weights)
    cumulative_revenue = np.maximum(
        cumulative_revenue, cumulative_revenue[:RECENT_DAYS][-1]
    )
    return np.divide(
        revenue[:RECENT_DAYS].sum(),
        cumulative_revenue,
        out=np.zeros_like(cumulative_revenue),
        where=cumulative_revenue > 0,
    )


def _compute_weekly_seasonality(revenue: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return seasonal indices for the next seven days, relative to average daily revenue.

    Weekday differences are retained only to the extent that their variance exceeds twice the
    sampling variance, roughly the 5% level of an F-test. A few low-volume weeks therefore give
    flat indices.
    """
    revenue_by_week = revenue[: len(revenue) // 7 * 7].reshape(-1, 7)[:, ::-1]
    if len(revenue_by_week) < 2:
        return np.ones(7)
    week_weights = (
        weights[::7][: len(revenue_by_week)]
        / weights[::7][: len(revenue_by_week)].sum()
    )
    weekday_means = week_weights @ revenue_by_week
    if weekday_means.var() == 0:
        return np.ones(7)
    effective_weeks = 1 / (week_weights @ week_weights)
    sampling_variance = (
        week_weights @ (revenue_by_week - weekday_means) ** 2
    ).mean() / (effective_weeks - 1)
    return 1 + max(1 - 2 * sampling_variance / weekday_means.var(ddof=1), 0) * (
        weekday_means / weekday_means.mean() - 1
    )


def _array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values.tolist())})"
