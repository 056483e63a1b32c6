"""Additive models: an outcome is the global mean plus one effect per categorical feature of a sale.

Least squares needs only the count and sum of the outcomes for each feature combination, so the
facts are scanned once and the model is fitted on those aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import amount_to_double, exact_sum, ratio
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.star import roll_up
from tillhouse.sources.scratch import Scratch, materialize

# Shrinks each effect toward zero, equivalent to adding this many sales with an average outcome.
RIDGE_PENALTY = 10

# Sales on these days of the month are held out from training so predictions can be evaluated.
HOLDOUT_CONDITION = "day(txn_date) % 5 = 0"

_VALID_RATING = "rating BETWEEN 0 AND 10"
_MAX_LEVELS = 2**31 - 1
# Predictions converge long before the effects, which keep shifting a constant between features.
BACKFITTING_SWEEPS = 4


def fit_effects(
    aggregates_df: DataFrame, features: Mapping[str, str]
) -> tuple[float | None, DataFrame]:
    """Fit a ridge regression on `outcomes` (a count) and `outcome_sum` per feature combination.

    Returns the global mean (None if there are no outcomes) and one row per `level`, formatted as
    'feature:value', with its `outcomes`, `outcome_sum` and `effect`. MLlib keeps one coefficient per
    level in memory, so this suits dimension-sized features; `backfit_effects` handles any cardinality.
    """
    levels_sql = ", ".join(
        _level_expr(feature, value_expr) for feature, value_expr in features.items()
    )
    level_arrays_df = aggregates_df.selectExpr(
        f"array({levels_sql}) AS levels", "outcomes", "outcome_sum"
    )
    with Scratch(aggregates_df.sparkSession) as scratch:
        group_stats_df = scratch.materialize(level_arrays_df)
        mean = _mean_outcome(group_stats_df)
        level_stats_df = materialize(
            group_stats_df.selectExpr(
                "explode(levels) AS level", "outcomes", "outcome_sum"
            )
            .groupBy("level")
            .agg(*alias_exprs(outcomes="sum(outcomes)", outcome_sum="sum(outcome_sum)"))
            .selectExpr("*", "array(level) AS levels")
        )
        if mean is None:
            return None, level_stats_df.selectExpr("*", "0D AS effect")

        # Apply the penalty as one pseudo-observation per level, as MLlib would rescale `regParam`.
        training_df = group_stats_df.selectExpr(
            "levels",
            "outcomes",
            f"{ratio('outcome_sum', 'outcomes')} - ({mean!r}D) AS label",
        ).union(level_stats_df.selectExpr("levels", f"{RIDGE_PENALTY}L", "0D"))
        encoder = CountVectorizer(
            inputCol="levels", outputCol="features", vocabSize=_MAX_LEVELS
        )
        encoder_model = encoder.fit(group_stats_df)
        model = LinearRegression(
            weightCol="outcomes",
            predictionCol="effect",
            fitIntercept=False,
            tol=1e-14,
            maxIter=1000,
        ).fit(encoder_model.transform(training_df))
    return mean, model.transform(encoder_model.transform(level_stats_df)).drop(
        "features"
    )


def backfit_effects(
    aggregates_df: DataFrame, features: Sequence[str], sweeps: int = BACKFITTING_SWEEPS
) -> tuple[float | None, dict[str, DataFrame]]:
    """Approximate the ridge regression by fitting each feature in turn to the others' residuals.

    Returns the mean and, for each feature, a DataFrame of its values (which must be non-null) and
    their `<feature>_effect`. Each step uses only joins and an aggregation, so every level gets an
    effect regardless of cardinality.
    """
    effects = {}
    with Scratch(aggregates_df.sparkSession) as scratch:
        group_stats_df = scratch.materialize(aggregates_df)
        mean = _mean_outcome(group_stats_df)
        if mean is None:
            return None, effects
        for remaining_sweeps in reversed(range(sweeps)):
            for feature in features:
                effects.pop(feature, None)
                residual_sum = "sum(outcome_sum - outcomes * expected)"
                effect_df = (
                    _with_expected(group_stats_df, mean, effects)
                    .groupBy(feature)
                    .agg(
                        *alias_exprs(
                            effect=f"{residual_sum} / (sum(outcomes) + {RIDGE_PENALTY})"
                        )
                    )
                    .toDF(feature, f"{feature}_effect")
                )
                effects[feature] = (
                    scratch.materialize(effect_df)
                    if remaining_sweeps
                    else materialize(effect_df)
                )
    return mean, effects


def compute_adjusted_ratings(
    facts: DataFrame, branches: DataFrame, product_lines: DataFrame
) -> DataFrame:
    """Compute each product line's rating controlling for branch effects, and vice versa."""
    aggregates_df = roll_up(
        facts.filter(_VALID_RATING),
        {"branch_key": branches, "product_line_key": product_lines},
        ["branch_code", "product_line_name"],
        outcomes="count(*)",
        outcome_sum=f"{exact_sum('rating')}.exact",
    )
    features = {"product_line": "product_line_name", "branch": "branch_code"}
    mean, effects_df = fit_effects(aggregates_df, features)
    return effects_df.select(
        *alias_exprs(
            kind="substring_index(level, ':', 1)",
            member="substr(level, instr(level, ':') + 1)",
            rated_count="outcomes",
            avg_rating=ratio("outcome_sum", "outcomes"),
            adjusted_rating=f"effect + {mean or 0.0!r}D",
        )
    )


def predict_ratings(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Predict each sale's rating from its product line, branch and customer type."""
    features = {
        "line": "product_line_key",
        "branch": "branch_code",
        "customer": "customer_type",
    }
    predictions_df = _predict(
        facts, branches, f"IF({_VALID_RATING}, rating, NULL)", features, highest=10
    )
    return predictions_df.selectExpr(
        "sales_key", "rating", "held_out", "prediction AS predicted_rating"
    )


def predict_membership(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Predict the probability that each sale was to a member from payment, branch and quantity."""
    label_expr = "CASE customer_type WHEN 'Member' THEN 1D WHEN 'Normal' THEN 0D END"
    features = {
        "payment": "payment",
        "branch": "branch_code",
        "quantity": "CASE WHEN quantity < 0 THEN -1 WHEN quantity > 10 THEN 10 ELSE quantity END",
    }
    return _predict(facts, branches, label_expr, features, highest=1).selectExpr(
        "sales_key",
        "int(outcome) AS label",
        "held_out",
        "prediction AS member_probability",
    )


def _predict(
    facts: DataFrame,
    branches: DataFrame,
    outcome_expr: str,
    features: Mapping[str, str],
    highest: int,
) -> DataFrame:
    """Add `outcome`, `held_out` and a `prediction` in [0, `highest`] trained on non-holdout rows."""
    branch_codes_df = branches.selectExpr("branch_key", "branch_code")
    level_exprs = {
        f"{feature}_level": _level_expr(feature, value_expr)
        for feature, value_expr in features.items()
    }
    sales_df = skew_safe_join(facts, branch_codes_df, "branch_key", "left").select(
        "*",
        *alias_exprs(outcome=outcome_expr, held_out=HOLDOUT_CONDITION, **level_exprs),
    )
    aggregates_df = (
        sales_df.filter("outcome IS NOT NULL AND NOT held_out")
        .groupBy(*level_exprs)
        .agg(
            *alias_exprs(
                outcomes="count(*)", outcome_sum=amount_to_double(exact_sum("outcome"))
            )
        )
    )
    mean, effects = backfit_effects(aggregates_df, list(level_exprs))
    if mean is None:
        return sales_df.selectExpr("*", "double(NULL) AS prediction")
    scored_df = _with_expected(sales_df, mean, effects)
    return scored_df.selectExpr(
        "*", f"least(greatest(expected, 0), {highest}) AS prediction"
    )


def _mean_outcome(group_stats_df: DataFrame) -> float | None:
    return group_stats_df.selectExpr(
        ratio("sum(outcome_sum)", "sum(outcomes)")
    ).first()[0]


def _with_expected(
    df: DataFrame, mean: float, effects: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `expected`: the mean plus the row's feature effects. Unseen levels contribute zero."""
    for feature, effect_df in effects.items():
        df = skew_safe_join(df, effect_df, feature, "left")
    terms = [f"{mean!r}D", *(f"coalesce({feature}_effect, 0)" for feature in effects)]
    return df.selectExpr("*", f"{' + '.join(terms)} AS expected")


def _level_expr(feature: str, value_expr: str) -> str:
    """Build SQL for 'feature:value'. Nulls form their own level, labelled with the feature alone."""
    return f"concat_ws(':', '{feature}', string({value_expr}))"
