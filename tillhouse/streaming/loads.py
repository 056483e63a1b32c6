"""Micro-batch processors that load complete deliveries or append individual records as facts."""

import logging

from pyspark.sql import DataFrame

from tillhouse.operators import facts
from tillhouse.operators.batches import prepare_feed_batches
from tillhouse.operators.cleaning import clean_records
from tillhouse.operators.date_order import infer_date_orders, normalize_to_month_first
from tillhouse.plans.loading.loader import LoadSettings, load_batches
from tillhouse.schema import FACTS
from tillhouse.session import log_row_warnings
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Release
from tillhouse.streaming.history import (
    HISTORICAL_HASHES,
    write_first_seen_records,
    with_historical_hashes,
)

logger = logging.getLogger(__name__)

STREAMED_FACTS = "streamed_facts"
DELIVERY_DATE_ORDERS = "delivery_date_orders"

_FACT_VALUE_COLUMNS = [
    column for column in FACTS.columns if column not in ("sales_key", "row_hash")
]


def load_deliveries(
    feed: DataFrame,
    release: Release,
    _scratch: Scratch,
    settings: LoadSettings = LoadSettings(),
) -> Release:
    """Run the warehouse load on complete deliveries, publishing each one separately.

    If the stream fails mid-batch, deliveries that were already loaded are skipped on retry.
    """
    load_batches(release.warehouse, prepare_feed_batches(feed), settings)
    return release.warehouse.latest()


def load_deliveries_in_either_date_order(
    feed: DataFrame,
    release: Release,
    scratch: Scratch,
    settings: LoadSettings = LoadSettings(),
) -> Release:
    """Load deliveries with day-first or month-first dates and store each one's inferred order."""
    staged_orders = release.warehouse.write(
        DELIVERY_DATE_ORDERS, infer_date_orders(feed)
    )
    date_orders = release.warehouse.read(staged_orders)
    day_first = date_orders.filter("date_order = 'day_first'")
    log_row_warnings(
        logger, day_first, "'The delivery of ' || delivered_at || ' is read day first'"
    )
    loaded = load_deliveries(
        normalize_to_month_first(feed, date_orders), release, scratch, settings
    )
    return loaded.appending(staged_orders)


def append_streamed_facts(
    feed: DataFrame,
    release: Release,
    scratch: Scratch,
    *,
    product_lines: DataFrame,
    branches: DataFrame,
    earlier: DataFrame,
) -> Release:
    """Append each sale's first loadable record as a fact, without updating the dimensions."""
    sales = (
        facts.resolve_dimension_keys(clean_records(feed), product_lines, branches)
        .filter(facts.LOADABLE)
        .withColumnRenamed("delivered_at", "loaded_at")
        .selectExpr("row_hash", "record_id", *_FACT_VALUE_COLUMNS)
    )
    release = with_historical_hashes(release, earlier)
    staged_facts = write_first_seen_records(
        sales,
        release,
        STREAMED_FACTS,
        scratch,
        arrived_at="loaded_at",
        index=HISTORICAL_HASHES,
    )
    return release.appending(staged_facts)
