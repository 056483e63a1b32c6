"""Micro-batch processors that monitor all records for branch changes and data quality issues."""

from pyspark.sql import DataFrame

from tillhouse.functions import all_not_null, alias_exprs, rules
from tillhouse.operators.cleaning import clean_records
from tillhouse.operators.dimensions import BRANCH, get_current_versions
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordered import (
    first_per_key,
    key_block_expr,
    with_previous_value,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release
from tillhouse.streaming.history import write_first_seen_records
from tillhouse.streaming.totals import upsert_totals

BRANCH_CHANGES = "branch_changes"
KNOWN_CITIES = "known_cities"
DELIVERY_QUALITY = "delivery_quality"
DELIVERY_QUALITY_HASHES = "delivery_quality_hashes"

_QUALITY_ISSUE_CONDITIONS = {
    "ineligible": f"NOT {rules.ELIGIBLE}",
    "negative_money": rules.NEGATIVE_MONEY,
    "nonpositive_quantity": rules.NONPOSITIVE_QUANTITY,
    "bad_rating": rules.INVALID_RATING,
}


def announce_branch_changes(
    feed: DataFrame, release: Release, scratch: Scratch, *, branches: DataFrame
) -> Release:
    """Emit an event when a branch's city differs from its previous record or dimension version."""
    warehouse = release.warehouse
    if KNOWN_CITIES in release.tables:
        known_cities = release.read(KNOWN_CITIES)
    else:
        known_cities = get_current_versions(BRANCH, branches).selectExpr(
            "branch_code AS branch", "city AS known_city"
        )
    branch_records = scratch.materialize(
        clean_records(feed)
        .filter(all_not_null("branch", "city"))
        .selectExpr("record_id", "delivered_at", "branch", "city")
    )
    transitions = with_previous_value(
        branch_records.selectExpr("*", f"{key_block_expr('record_id')} AS block"),
        levels=[["branch"], ["delivered_at", "block"]],
        order=["record_id"],
        column="city",
        name="city_before",
    ).filter("city_before IS DISTINCT FROM city")
    changes = (
        skew_safe_join(transitions, known_cities, "branch", "left")
        .selectExpr(
            "record_id",
            "delivered_at",
            "branch",
            "coalesce(city_before, known_city) AS old_city",
            "city AS new_city",
        )
        .filter("old_city IS DISTINCT FROM new_city")
    )
    staged = warehouse.write(BRANCH_CHANGES, changes)

    latest_changes = first_per_key(
        warehouse.read(staged), ["branch"], ["delivered_at DESC", "record_id DESC"]
    )
    updated_cities = known_cities.join(latest_changes, "branch", "full").selectExpr(
        "branch", "coalesce(new_city, known_city) AS known_city"
    )
    return release.appending(staged).replacing(
        warehouse.write(KNOWN_CITIES, updated_cities)
    )


def count_quality_problems(
    feed: DataFrame, release: Release, scratch: Scratch
) -> Release:
    """Add a micro-batch to the per-delivery issue counts and recompute each delivery's status."""
    warehouse = release.warehouse
    records = clean_records(feed)
    record_hashes = records.selectExpr(
        "row_hash", "txn_date", "delivered_at", "record_id"
    )
    first_seen = write_first_seen_records(
        record_hashes, release, DELIVERY_QUALITY_HASHES, scratch
    )

    issue_exprs = {
        name: f"count_if({rule})" for name, rule in _QUALITY_ISSUE_CONDITIONS.items()
    }
    new_hash_counts = warehouse.read(first_seen).groupBy("delivered_at").count()
    counts = (
        records.groupBy("delivered_at")
        .agg(*alias_exprs(record_count="count(*)", **issue_exprs))
        .join(new_hash_counts, "delivered_at", "left")
        .selectExpr(
            "delivered_at",
            "record_count",
            "record_count - coalesce(count, 0) AS seen_before",
            *issue_exprs,
        )
    )
    summary = upsert_totals(
        release, DELIVERY_QUALITY, counts, ["delivered_at"]
    ).selectExpr(
        "*",
        """CASE WHEN negative_money + nonpositive_quantity > 0 THEN 'error'
            WHEN bad_rating > 0 THEN 'warning' ELSE 'ok' END AS status""",
    )
    return release.appending(first_seen).replacing(
        warehouse.write(DELIVERY_QUALITY, summary)
    )
