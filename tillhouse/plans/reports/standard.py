"""The nine standard reports.

Each sums the facts first and applies its windows to those sums, so a window never holds more than
one branch's days, or months times product lines. Facts stay with the branch version they were
loaded under. Three reports show current versions only, which hides a branch's sales from before a
move; `current_only=False` brings them back.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.functions.amounts import (
    sum_amount_structs,
    amount_count,
    amount_to_double,
    exact_sum,
    amount_struct,
    round_to_cents,
    ratio,
    to_rounded_double,
    rounded_ratio,
    rounded_amount_ratio,
    times,
)
from tillhouse.functions.times import year_month
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.star import roll_up, with_month
from tillhouse.schema import BRANCHES, FACTS, PRODUCT_LINES, Table

RISING, FALLING = True, False

KPI_METRICS = (
    "total_sales",
    "avg_basket",
    "transactions",
    "avg_quantity",
    "avg_rating",
)

# The sums behind the dashboard. They add up across any split of the sales.
KPI_AGGREGATES = {
    "transactions": "count(*)",
    "revenue": exact_sum("total"),
    "quantity_sum": "sum(CAST(quantity AS decimal(38, 0)))",
    "quantity_count": "count(quantity)",
    "rating_sum": exact_sum("rating"),
    "rating_count": amount_count("rating"),
}


@dataclass(frozen=True)
class Report:
    """A report's unsorted rows, the tables they come from, their order and the control column."""

    rows: Callable[..., DataFrame]
    reads: Sequence[Table]
    order: Mapping[str, bool]
    control: str

    def sort(self, rows: DataFrame) -> DataFrame:
        if not self.order:
            return rows
        return rows.orderBy(*self.order, ascending=list(self.order.values()))


REPORTS: dict[str, Report] = {}


def report(reads: Sequence[Table], order: Mapping[str, bool], control: str):
    """Enter a function in `REPORTS` and have it return its rows in order."""

    def register(rows: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        entry = REPORTS[rows.__name__] = Report(rows, reads, order, control)

        @wraps(rows)
        def sorted_rows(*tables: DataFrame, **options) -> DataFrame:
            return entry.sort(rows(*tables, **options))

        return sorted_rows

    return register


@report(
    [FACTS, PRODUCT_LINES],
    order={"avg_rating": FALLING, "product_line_name": RISING},
    control="avg_rating",
)
def rating_by_product_line(facts: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Each product line's mean rating, and its number of sales whether rated or not."""
    return roll_up(
        facts,
        {"product_line_key": product_lines},
        ["product_line_name"],
        rating_sum=exact_sum("rating"),
        rated=amount_count("rating"),
        transaction_count="count(*)",
    ).selectExpr(
        "product_line_name",
        f"{ratio(amount_to_double('rating_sum'), 'rated')} AS avg_rating",
        "transaction_count",
    )


@report(
    [FACTS],
    order={"avg_transaction_value": FALLING, "customer_type": RISING},
    control="avg_transaction_value",
)
def customer_type_spend(facts: DataFrame) -> DataFrame:
    """What each type of customer spends: in total, per priced sale, and as a share of all."""
    by_type = facts.groupBy(
        *alias_exprs(customer_type="coalesce(customer_type, 'Unknown')")
    ).agg(
        *alias_exprs(
            sales="count(*)", revenue=exact_sum("total"), priced=amount_count("total")
        )
    )
    return by_type.selectExpr(
        "*", f"{sum_amount_structs('revenue', 'OVER ()')} AS all_revenue"
    ).select(
        "customer_type",
        *alias_exprs(
            transaction_count="sales",
            total_sales=amount_to_double("revenue"),
            avg_transaction_value=ratio(amount_to_double("revenue"), "priced"),
            sales_share=rounded_amount_ratio("revenue", "all_revenue", places=4),
        ),
    )


@report([FACTS], order={}, control="total_sales")
def kpi_dashboard(facts: DataFrame) -> DataFrame:
    """The five headline figures, in one row even if there are no sales."""
    return with_kpi_metrics(facts.agg(*alias_exprs(**KPI_AGGREGATES))).selectExpr(
        *KPI_METRICS
    )


def with_kpi_metrics(sums: DataFrame) -> DataFrame:
    """Add the headline figures to `KPI_SUMS`. The average basket counts unpriced sales too."""
    return sums.select(
        "*",
        *alias_exprs(
            total_sales=to_rounded_double("revenue"),
            avg_basket=rounded_amount_ratio("revenue", amount_struct("transactions")),
            avg_quantity=rounded_ratio("quantity_sum", "quantity_count"),
            avg_rating=rounded_amount_ratio(
                "rating_sum", amount_struct("rating_count")
            ),
        ),
    )


@report(
    [FACTS, BRANCHES],
    order={"transaction_count": FALLING, "branch_code": RISING, "city": RISING},
    control="invoice_count",
)
def sales_per_branch(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """The sales and distinct invoices of each branch in each city it has traded in."""
    return (
        skew_safe_join(facts, branches, "branch_key")
        .groupBy("branch_code", "city")
        .agg(
            *alias_exprs(
                transaction_count="count(*)", invoice_count="count(DISTINCT invoice_id)"
            )
        )
    )


@report(
    [FACTS],
    order={"total_sales": FALLING, "payment_method": RISING},
    control="total_sales",
)
def sales_by_payment(facts: DataFrame) -> DataFrame:
    """Revenue by payment method."""
    return facts.groupBy(
        *alias_exprs(payment_method="coalesce(payment, 'Unknown')")
    ).agg(*alias_exprs(total_sales=amount_to_double(exact_sum("total"))))


@report(
    [FACTS, BRANCHES],
    order={"branch_code": RISING, "txn_date": RISING},
    control="running_revenue",
)
def running_revenue_daily(
    facts: DataFrame, branches: DataFrame, current_only: bool = True
) -> DataFrame:
    """Each branch's revenue on each trading day and up to it."""
    days = roll_up(
        facts,
        {"branch_key": _filter_branch_versions(branches, current_only)},
        ["branch_code", "txn_date"],
        revenue=exact_sum("total"),
    )
    return with_running_revenue(days, "branch_code").drop("revenue")


def with_running_revenue(days: DataFrame, branch: str) -> DataFrame:
    """Add `day_revenue` and `running_revenue` to exact daily `revenue`, rounding them last."""
    so_far = f"OVER (PARTITION BY {branch} ORDER BY txn_date ROWS UNBOUNDED PRECEDING)"
    return days.selectExpr(
        "*", f"{sum_amount_structs('revenue', so_far)} AS so_far"
    ).select(
        *days.columns,
        *alias_exprs(
            day_revenue=to_rounded_double("revenue"),
            running_revenue=to_rounded_double("so_far"),
        ),
    )


@report(
    [FACTS, BRANCHES, PRODUCT_LINES],
    order=dict.fromkeys(
        [
            "year_month",
            "branch_code",
            "product_rank_in_branch_month",
            "product_line_name",
            "city",
        ],
        RISING,
    ),
    control="product_rank_in_branch_month",
)
def monthly_branch_product(
    facts: DataFrame, branches: DataFrame, product_lines: DataFrame
) -> DataFrame:
    """Monthly revenue by branch, city and product line, ranked and with a running total.

    The total runs through a branch's rows in the order in which the report lists them.
    """
    so_far = """OVER (PARTITION BY branch_code ORDER BY month, takings DESC, product_line_name, city
        ROWS UNBOUNDED PRECEDING)"""
    sums = roll_up(
        with_month(facts),
        {"branch_key": branches, "product_line_key": product_lines},
        ["branch_code", "month", "city", "product_line_name"],
        takings=exact_sum("total"),
    )
    return sums.selectExpr(
        "*", f"{sum_amount_structs('takings', so_far)} AS so_far"
    ).selectExpr(
        f"{year_month('month')} AS year_month",
        "branch_code",
        "city",
        "product_line_name",
        f"{amount_to_double('takings')} AS revenue",
        """bigint(rank() OVER (PARTITION BY branch_code, month ORDER BY takings DESC))
            AS product_rank_in_branch_month""",
        f"{amount_to_double('so_far')} AS running_revenue_in_branch",
    )


@report(
    [FACTS, BRANCHES],
    order={"branch_code": RISING, "year_month": RISING},
    control="prev_month_revenue",
)
def month_over_month(
    facts: DataFrame, branches: DataFrame, current_only: bool = True
) -> DataFrame:
    """Each branch's monthly revenue beside that of the last month in which it traded."""
    previous = "lag(takings) OVER (PARTITION BY branch_code ORDER BY month)"
    return roll_up(
        with_month(facts),
        {"branch_key": _filter_branch_versions(branches, current_only)},
        ["branch_code", "month"],
        takings=exact_sum("total"),
    ).select(
        "branch_code",
        *alias_exprs(
            year_month=year_month("month"),
            revenue=to_rounded_double("takings"),
            prev_month_revenue=to_rounded_double(previous),
        ),
    )


@report(
    [FACTS, BRANCHES, PRODUCT_LINES],
    order=dict.fromkeys(["branch_code", "rev_rank", "product_line_name"], RISING),
    control="branch_revenue_pct",
)
def top_product_lines(
    facts: DataFrame,
    branches: DataFrame,
    product_lines: DataFrame,
    places: int = 3,
    current_only: bool = True,
) -> DataFrame:
    """Each branch's best-selling product lines, with their share of all its revenue.

    Lines are compared by their revenue as shown, in whole cents, and ties share a place.
    """
    branch_revenue = sum_amount_structs(
        round_to_cents("revenue"), "OVER (PARTITION BY branch_code)"
    )
    sums = roll_up(
        facts,
        {
            "branch_key": _filter_branch_versions(branches, current_only),
            "product_line_key": product_lines,
        },
        ["branch_code", "product_line_name"],
        revenue=exact_sum("total"),
    ).selectExpr("*", f"{branch_revenue} AS branch_revenue")
    return get_top_product_lines(sums, "branch_code", places).select(
        "branch_code",
        "product_line_name",
        *alias_exprs(
            revenue=amount_to_double("cents"),
            rev_rank="rev_rank",
            branch_revenue_pct=rounded_amount_ratio(
                times("cents", 100), "branch_revenue"
            ),
        ),
    )


def get_top_product_lines(sums: DataFrame, branch: str, places: int) -> DataFrame:
    """The rows in each branch's first `places` by `revenue` in `cents`, with their `rev_rank`."""
    rank = f"dense_rank() OVER (PARTITION BY {branch} ORDER BY cents DESC)"
    shown = sums.selectExpr("*", f"{round_to_cents('revenue')} AS cents")
    leaders = shown.selectExpr("*", f"{rank} AS place").filter(f"place <= {places}")
    return leaders.selectExpr("* EXCEPT (place)", "bigint(place) AS rev_rank")


def _filter_branch_versions(branches: DataFrame, current_only: bool) -> DataFrame:
    return branches.filter("is_current = 1") if current_only else branches
