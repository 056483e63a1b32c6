"""Branch trend analysis. Sales are attributed by branch code across all dimension versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import (
    sum_amount_structs,
    amount_to_double,
    exact,
    exact_sum,
    subtract_amounts,
    amount_or_zero,
    ratio,
    times,
    overflow_part,
)
from tillhouse.functions.times import hour_of_day, utc_date, year_month
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordered import key_block_expr, with_running_totals
from tillhouse.operators.star import roll_up, with_branch_code, with_month
from tillhouse.sources.warehouse import Release, Warehouse

SALES_LEDGER = "sales_ledger"
SALES_LEDGER_EXPORT = "export_sales_ledger"


def compute_daily_revenue(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute `sales` and the `revenue` amount (0 if no totals) per branch and day with sales."""
    return roll_up(
        facts,
        {"branch_key": branches},
        ["branch_code", "txn_date"],
        sales="count(*)",
        revenue=amount_or_zero(exact_sum("total")),
    )


def compute_closed_version_revenue(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each branch's revenue under closed versions, which current-version reports omit."""
    sums = facts.groupBy("branch_key").agg(
        *alias_exprs(sales="count(*)", revenue=exact_sum("total"))
    )
    current_revenue, closed_revenue = (
        amount_to_double(
            amount_or_zero(sum_amount_structs("revenue", f"FILTER (WHERE {condition})"))
        )
        for condition in ("is_current = 1", "is_current <> 1")
    )
    return (
        branches.join(sums, "branch_key", "left")
        .groupBy("branch_code")
        .agg(
            *alias_exprs(
                version_count="count(*)",
                city_count="count(DISTINCT city)",
                hidden_facts="coalesce(sum(sales) FILTER (WHERE is_current <> 1), 0)",
                shown_revenue=current_revenue,
                hidden_revenue=closed_revenue,
                hidden_share=ratio(
                    closed_revenue, amount_to_double(sum_amount_structs("revenue"))
                ),
            )
        )
    )


def join_branch_as_of_sale_date(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Join each fact to the branch version valid on its sale date (point-in-time join).

    A branch's versions are converted to non-overlapping date ranges that cover all dates, so each
    fact matches exactly one. The first range has no lower bound, and if several versions start on
    the same day, only the last is kept.
    """
    start_date = utc_date("valid_from")
    window = "OVER (PARTITION BY branch_code ORDER BY valid_from)"
    periods = branches.select(
        *alias_exprs(
            dated_code="branch_code",
            dated_branch_key="branch_key",
            dated_city="city",
            first_day=f"IF(row_number() {window} = 1, NULL, {start_date})",
            end_day=f"lead({start_date}) {window}",
        )
    ).filter("coalesce(first_day < end_day, true)")
    join_condition = """branch_code = dated_code
        AND (first_day IS NULL OR first_day <= txn_date)
        AND (end_day IS NULL OR txn_date < end_day)"""
    return skew_safe_join(
        with_branch_code(facts, branches), periods, expr(join_condition)
    ).selectExpr(
        "sales_key",
        "branch_code",
        "txn_date",
        "branch_key AS loaded_branch_key",
        "dated_branch_key",
        "dated_city",
        "branch_key <> dated_branch_key AS rekeyed",
    )


def compute_monthly_growth(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each branch's revenue and growth for every month from its first sale to its last."""
    monthly_revenue = roll_up(
        with_month(facts),
        {"branch_key": branches},
        ["branch_code", "month"],
        takings=exact_sum("total"),
    )
    window = "OVER (PARTITION BY branch_code ORDER BY month)"
    # Fill the gaps between months that have sales with zero-revenue rows.
    gap_filled = (
        monthly_revenue.selectExpr(
            "*", f"coalesce(add_months(lead(month) {window}, -1), month) AS until"
        )
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, month)))) AS later"
        )
        .selectExpr(
            "branch_code",
            "add_months(month, later) AS month",
            f"{amount_or_zero('IF(later = 0, takings, NULL)')} AS takings",
        )
    )
    with_prior_periods = gap_filled.select(
        "*",
        *alias_exprs(
            so_far=sum_amount_structs(
                "takings", "OVER (PARTITION BY branch_code, year(month) ORDER BY month)"
            ),
            month_before=f"lag(takings, 1) {window}",
            year_before=f"lag(takings, 12) {window}",
        ),
    )

    def growth_expr(prior_col: str) -> str:
        base = amount_to_double(prior_col)
        return f"IF({base} > 0, {ratio(amount_to_double(subtract_amounts('takings', prior_col)), base)}, NULL)"

    return with_prior_periods.select(
        "branch_code",
        *alias_exprs(
            year_month=year_month("month"),
            revenue=amount_to_double("takings"),
            year_to_date=amount_to_double("so_far"),
            month_growth=growth_expr("month_before"),
            year_growth=growth_expr("year_before"),
        ),
    )


def detect_revenue_spikes(
    facts: DataFrame,
    branches: DataFrame,
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag daily revenue spikes by z-score against the branch's preceding calendar days.

    Days without sales count as zero in the baseline. They need no rows, because their contribution
    to the variance is derived from the mean of the days with sales.
    """
    template = (
        "OVER (PARTITION BY branch_code ORDER BY day RANGE BETWEEN {} PRECEDING AND {})"
    )
    week_window = template.format(6, "CURRENT ROW")
    baseline_window = template.format(baseline_days, "1 PRECEDING")
    active_day_mean = ratio(amount_to_double("earlier"), "traded")
    sum_of_squares = f"""traded * traded_variance
        + traded * pow({active_day_mean}, 2) * (1 - traded / {baseline_days})"""
    scaled_deviation = amount_to_double(
        subtract_amounts(times("takings", baseline_days), "earlier")
    )
    return (
        compute_daily_revenue(facts, branches)
        .selectExpr(
            "branch_code",
            "txn_date",
            "revenue AS takings",
            "unix_date(txn_date) AS day",
        )
        .select(
            "*",
            *alias_exprs(
                week=sum_amount_structs("takings", week_window),
                earlier=amount_or_zero(sum_amount_structs("takings", baseline_window)),
                traded=f"count(*) {baseline_window}",
                traded_variance=f"var_pop({amount_to_double('takings')}) {baseline_window}",
            ),
        )
        .select(
            "branch_code",
            "txn_date",
            *alias_exprs(
                revenue=amount_to_double("takings"),
                revenue_7d=amount_to_double("week"),
                baseline=f"{amount_to_double('earlier')} / {baseline_days}",
                z_score=ratio(
                    scaled_deviation, f"sqrt(({sum_of_squares}) * {baseline_days})"
                ),
                is_spike=f"coalesce(z_score > {threshold}, false)",
            ),
        )
    )


def count_sales_by_hour(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate sales by branch, weekday (Monday is 1) and hour (-1 if the time is unparseable)."""
    with_time_parts = facts.selectExpr(
        "*",
        "weekday(txn_date) + 1 AS weekday",
        f"coalesce({hour_of_day('txn_time')}, -1) AS sale_hour",
    )
    return roll_up(
        with_time_parts,
        {"branch_key": branches},
        ["branch_code", "weekday", "sale_hour"],
        transaction_count="count(*)",
        revenue=exact_sum("total"),
    ).withColumn("revenue", expr(amount_to_double("revenue")))


def build_sales_ledger(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Number each branch's sales by date and key, and add the running revenue.

    Windows are split into key blocks, so no task has to process a whole branch or branch-day.
    """
    sales = with_branch_code(facts, branches).selectExpr(
        "sales_key",
        "branch_code",
        "txn_date",
        "total",
        f"{key_block_expr('sales_key')} AS block",
    )
    return with_running_totals(
        sales,
        levels=[["branch_code"], ["txn_date"], ["block"]],
        order=["sales_key"],
        totals={
            "line_number": "1",
            "balance": f"coalesce({exact('total')}, 0)",
            "vast_balance": f"coalesce({overflow_part('total')}, 0)",
        },
    ).selectExpr(
        "sales_key",
        "branch_code",
        "line_number",
        "txn_date",
        "total",
        "vast_balance + double(balance) AS running_revenue",
    )


def publish_sales_ledger(
    warehouse: Warehouse, facts: DataFrame, branches: DataFrame
) -> Release:
    """Publish the ledger table and a CSV export sorted by branch and line number."""
    ledger_table = warehouse.write(SALES_LEDGER, build_sales_ledger(facts, branches))
    sorted_ledger = warehouse.read(ledger_table).orderBy("branch_code", "line_number")
    ledger_export = warehouse.export(SALES_LEDGER_EXPORT, sorted_ledger)
    return warehouse.latest().replacing(ledger_table, ledger_export).publish()
