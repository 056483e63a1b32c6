"""Recovery drills: inject load failures on real storage to verify that data stays intact."""

import logging

from pyspark.sql import DataFrame

from tillhouse.plans.loading.loader import LoadSettings, load_staged
from tillhouse.schema import FACTS
from tillhouse.sources.warehouse import StoredTable, Warehouse

logger = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised to simulate a failure during a recovery drill."""


class FailBeforeFactWrite(Warehouse):
    """Warehouse that fails after the dimension writes and before the fact write."""

    def write(self, name: str, rows: DataFrame, *args, **kwargs) -> StoredTable:
        if name == FACTS.name:
            raise InjectedFailure("stopped after the dimension writes")
        return super().write(name, rows, *args, **kwargs)


class FailDuringFactWrite(Warehouse):
    """Warehouse that fails after writing about half of the new facts."""

    def write(self, name: str, rows: DataFrame, *args, **kwargs) -> StoredTable:
        if name == FACTS.name:
            super().write(name, rows.filter("xxhash64(row_hash) < 0"), *args, **kwargs)
            raise InjectedFailure("stopped during the fact write")
        return super().write(name, rows, *args, **kwargs)


def attempt_load(
    warehouse: Warehouse, warehouse_cls: type[Warehouse] = Warehouse
) -> None:
    """Load the staged batch, reopening the warehouse from its root path to simulate a restart."""
    try:
        load_staged(
            warehouse_cls(warehouse.spark, warehouse.root.uri),
            LoadSettings(quality=None),
        )
    except InjectedFailure as exc:
        logger.warning("Drill: the load %s", exc)
