"""Tests comparing models and data mining with brute force or a simple baseline on holdout data."""

import math
import re
import unicodedata
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.builders import make_df
from tests.comparing import assert_same_rows, query_duckdb, collect_sorted_rows
from tillhouse.plans.models import effects, forecast, jobs, segments
from tillhouse.schema import BRANCHES, FACTS, FEED, PRODUCT_LINES
from tillhouse.sources.tables import read_tables


def sales(data_dir) -> pd.DataFrame:
    query = """FROM silver_fact_sales
        LEFT JOIN silver_dim_branch USING (branch_key)
        LEFT JOIN silver_dim_product_line USING (product_line_key)"""
    return pd.DataFrame(query_duckdb(data_dir, query)).set_index("sales_key")


def mean_squared_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).mean(skipna=False)


def test_adjusted_ratings_match_closed_form_ridge_solution(spark, data_dir):
    rated_pdf = sales(data_dir).dropna(subset=["branch_code", "product_line_name"])
    rated_pdf = rated_pdf[rated_pdf.rating.between(0, 10)]
    design_matrix = pd.concat(
        {
            "branch": pd.get_dummies(rated_pdf.branch_code),
            "product_line": pd.get_dummies(rated_pdf.product_line_name),
        },
        axis=1,
    )
    x = design_matrix.to_numpy(float)
    y = rated_pdf.rating.to_numpy()
    solution = y.mean() + np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (y - y.mean())
    )
    expected = zip(
        *zip(*design_matrix.columns), x.sum(axis=0), x.T @ y / x.sum(axis=0), solution
    )
    assert_same_rows(
        collect_sorted_rows(jobs.adjusted_ratings(spark, data_dir)), sorted(expected)
    )


def test_effects_are_optimal_when_cardinality_exceeds_direct_solver_limit(spark):
    sums_df = spark.range(15_000).selectExpr(
        "id div 3 AS shop",
        "id % 7 AS line",
        "1 + id % 40 AS outcomes",
        "id % 97 AS outcome_sum",
    )
    mean, effects_df = effects.fit_effects(sums_df, {"shop": "shop", "line": "line"})
    effect_by_level = dict(collect_sorted_rows(effects_df, "level", "effect"))
    sums_pdf = sums_df.toPandas()
    levels = [
        f"{feature}:" + sums_pdf[feature].astype(str) for feature in ("shop", "line")
    ]
    predicted = mean + sum(level.map(effect_by_level) for level in levels)
    residuals = sums_pdf.outcome_sum - sums_pdf.outcomes * predicted
    for level in levels:
        residual_sums = residuals.groupby(level).sum()
        assert np.allclose(
            residual_sums,
            effects.RIDGE_PENALTY * residual_sums.index.map(effect_by_level),
            atol=0.01,
        )


def test_backfitting_estimates_effect_for_every_level(spark):
    sums_df = spark.range(300_000).selectExpr(
        "id AS payment",
        "id % 2 AS shop",
        "30 AS outcomes",
        "30D * (shop + id % 3) AS outcome_sum",
    )
    mean, effects_by_feature = effects.backfit_effects(
        sums_df, ["shop", "payment"], sweeps=2
    )
    assert mean == 1.5
    assert dict(collect_sorted_rows(effects_by_feature["shop"])) == pytest.approx(
        {0: -0.5, 1: 0.5}, abs=0.001
    )
    within_tolerance_df = effects_by_feature["payment"].where(
        "abs(payment_effect - 0.75 * (payment % 3 - 1)) < 0.001"
    )
    assert within_tolerance_df.count() == 300_000


@pytest.mark.parametrize(
    ("job", "outcome", "highest", "baseline_trait"),
    [
        (jobs.rating_prediction, "rating", 10, "product_line_key"),
        (jobs.customer_type_prediction, "label", 1, "payment"),
    ],
)
def test_predictions_beat_group_mean_baseline(
    spark, sample_dir, job, outcome, highest, baseline_trait
):
    facts_pdf = sales(sample_dir)
    predictions_pdf = (
        job(spark, sample_dir).toArrow().to_pandas().set_index("sales_key")
    )
    predicted = predictions_pdf.iloc[:, -1]
    group_keys = facts_pdf[baseline_trait].map(repr)
    assert sorted(predictions_pdf.index) == sorted(facts_pdf.index)
    assert predicted.between(0, highest).all()

    valid_labels = predictions_pdf[outcome][
        predictions_pdf[outcome].between(0, highest)
    ]
    y_train = valid_labels[~predictions_pdf.held_out]
    y_test = valid_labels[predictions_pdf.held_out]
    baseline = group_keys.map(y_train.groupby(group_keys).mean()).fillna(y_train.mean())
    errors = [
        mean_squared_error(y_pred[y_test.index], y_test)
        for y_pred in (predicted, baseline)
    ]
    assert len(y_test) > 1000 and errors[0] < errors[1]


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    facts_df, branches_df = read_tables(spark, awkward_dir, FACTS, BRANCHES)
    for predict, column, replacement in (
        (effects.predict_ratings, "rating", "1.5D"),
        (effects.predict_membership, "customer_type", "'Member'"),
    ):
        altered_df = facts_df.withColumn(
            column, expr(f"IF(day(txn_date) % 5 = 0, {replacement}, {column})")
        )
        results = [predict(df, branches_df) for df in (facts_df, altered_df)]
        original_rows, altered_rows = (
            collect_sorted_rows(result_df, "sales_key", result_df.columns[-1])
            for result_df in results
        )
        assert_same_rows(original_rows, altered_rows)
        assert len(original_rows) == facts_df.count() and all(
            value is not None for _, value in original_rows
        )


@pytest.mark.parametrize(("rating", "prediction"), [(None, None), (7.0, 7.0)])
def test_predict_ratings_with_zero_or_one_training_rating(spark, rating, prediction):
    facts_df = make_df(
        spark, FACTS, {"txn_date": date(2023, 1, 4), "rating": rating}, {"rating": 1.0}
    )
    predictions_df = effects.predict_ratings(facts_df, make_df(spark, BRANCHES, {}))
    assert (
        collect_sorted_rows(predictions_df, "predicted_rating") == [(prediction,)] * 2
    )


def test_each_branch_is_assigned_to_nearest_centroid(spark, data_dir):
    facts_pdf = sales(data_dir)
    product_mixes = pd.crosstab(
        facts_pdf.branch_code, facts_pdf.product_line_key, normalize="index"
    )
    segments_pdf = (
        jobs.branch_segments(spark, data_dir)
        .toPandas()
        .set_index("branch_code")
        .sort_index()
    )
    assert (
        segments_pdf.fact_count.to_dict()
        == facts_pdf.branch_code.value_counts().to_dict()
    )
    assert list(segments_pdf.segment.drop_duplicates()) == [1, 2, 3, 4, 5]

    centroids = product_mixes.groupby(segments_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(product_mixes.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        segments_pdf.distance,
        distances[np.arange(len(segments_pdf)), segments_pdf.segment - 1],
    )
    assert np.allclose(segments_pdf.distance, distances.min(axis=1))


def test_few_distinct_product_mixes_get_one_segment_each(spark):
    lines_by_branch = {1: [1, 2], 2: [3], 3: [1, 1, 2, 2]}
    facts = [
        {"branch_key": key, "product_line_key": line}
        for key in lines_by_branch
        for line in lines_by_branch[key]
    ]
    branches = [
        {"branch_key": key, "branch_code": code}
        for key, code in zip(lines_by_branch, "ABC")
    ]
    segments_df = segments.segment_branches(
        make_df(spark, FACTS, *facts), make_df(spark, BRANCHES, *branches)
    )
    assert collect_sorted_rows(segments_df) == [
        ("A", 2, 1, 0),
        ("B", 1, 2, 0),
        ("C", 4, 1, 0),
    ]


def test_forecast_beats_trailing_four_week_mean(spark, sample_dir):
    facts_pdf = sales(sample_dir).dropna(subset="branch_code")
    test_start = facts_pdf.txn_date.max() - timedelta(days=27)
    train_pdf = facts_pdf[facts_pdf.txn_date < test_start]
    recent_pdf = train_pdf[train_pdf.txn_date >= test_start - timedelta(days=28)]
    daily_revenue = facts_pdf.groupby(["branch_code", "txn_date"]).total.sum()

    forecast_pdf = jobs.branch_revenue_forecast(spark, sample_dir).toPandas()
    branch_dates = list(zip(forecast_pdf.branch_code, forecast_pdf.txn_date))
    assert sorted(branch_dates) == [
        (code, test_start + timedelta(days=offset))
        for code in sorted(set(train_pdf.branch_code))
        for offset in range(28)
    ]
    assert np.allclose(
        forecast_pdf.actual_revenue, [daily_revenue.get(key, 0) for key in branch_dates]
    )
    baseline = forecast_pdf.branch_code.map(
        recent_pdf.groupby("branch_code").total.sum() / 28
    ).fillna(0)
    assert mean_squared_error(
        forecast_pdf.forecast_revenue, forecast_pdf.actual_revenue
    ) < mean_squared_error(baseline.clip(lower=0), forecast_pdf.actual_revenue)


def test_forecast_ignores_test_period_and_is_non_negative(spark, awkward_dir):
    facts_df, branches_df = read_tables(spark, awkward_dir, FACTS, BRANCHES)
    original_rows = collect_sorted_rows(
        forecast.backtest_revenue(facts_df, branches_df).drop("actual_revenue")
    )
    test_start = min(day for _, day, _ in original_rows)
    altered_df = facts_df.withColumn(
        "total", expr(f"IF(txn_date >= '{test_start}', 1e6, total)")
    )
    altered_rows = collect_sorted_rows(
        forecast.backtest_revenue(altered_df, branches_df).drop("actual_revenue")
    )
    assert_same_rows(original_rows, altered_rows)
    assert all(0 <= revenue < math.inf for _, _, revenue in original_rows)


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    days = [date(2023, 1, 4) + timedelta(days=offset) for offset in range(98)]
    facts_df = make_df(
        spark, FACTS, *({"txn_date": day, "total": 1.0 + day.weekday()} for day in days)
    )
    for row in forecast.backtest_revenue(
        facts_df, make_df(spark, BRANCHES, {})
    ).collect():
        assert row.forecast_revenue == pytest.approx(row.actual_revenue)


def test_forecast_gives_older_days_lower_but_nonzero_weight(spark):
    def forecast_with_extra_sales(age_days: int) -> float:
        days = [date(2023, 1, 1) - timedelta(days=offset) for offset in range(800)]
        extra_sales = [
            {"txn_date": day, "branch_key": 2}
            for day in (days[-1], *days[age_days : age_days + 7])
        ]
        facts_df = make_df(
            spark, FACTS, *({"txn_date": day} for day in days), *extra_sales
        )
        branches_df = make_df(
            spark, BRANCHES, {}, {"branch_key": 2, "branch_code": "B"}
        )
        forecast_df = forecast.backtest_revenue(facts_df, branches_df).where(
            "branch_code = 'B'"
        )
        return forecast_df.first().forecast_revenue

    assert forecast_with_extra_sales(450) > forecast_with_extra_sales(700) > 0


def is_within_one_edit(left: str, right: str) -> bool:
    left, right = (
        re.sub(" +", " ", unicodedata.normalize("NFC", name).lower()).strip(" ")
        for name in (left, right)
    )
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]
