"""Full refresh: ingest CSV extracts into bronze, build gold and register it in the catalog."""

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from mobility_mart.model.calendar import build_calendar
from mobility_mart.model.facts import build_gold_trips
from mobility_mart.model.typed import apply_extract_schema
from mobility_mart.plans.warehouse import (
    BRONZE,
    BRONZE_TABLES,
    GOLD,
    GOLD_TABLES,
    Warehouse,
)
from mobility_mart.schemas import EXTRACTS
from mobility_mart.session import run_concurrently
from mobility_mart.settings import CALENDAR_BEGIN, CALENDAR_END
from mobility_mart.sources.csv import PLAIN_CSV, CsvDialect, read_extract
from mobility_mart.sources.files import exists, read_marker, write_marker

log = logging.getLogger(__name__)

_EXTRACTS_BY_NAME = {extract.name: extract for extract in EXTRACTS}


@dataclass(frozen=True)
class WarehouseLoad:
    """One load of a delivery in ``source_dir``, which replaces all that the warehouse holds.

    A receipt is kept for each finished table. To resume a load that stopped, run it again with the
    same ``load_id`` and parameters: tables with a matching receipt are kept, all others rewritten.
    A new delivery needs a new id, which is the default.
    """

    warehouse: Warehouse
    source_dir: str
    as_of: date = field(default_factory=lambda: datetime.now(UTC).date())
    calendar_begin: date = CALENDAR_BEGIN
    calendar_end: date = CALENDAR_END
    dialect: CsvDialect = PLAIN_CSV
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def run(self) -> None:
        """Load all nine tables and register the five gold tables."""
        self.check()
        log.info("Load %s reads %s as of %s", self.load_id, self.source_dir, self.as_of)
        self.land_bronze()
        self.build_gold()
        self.warehouse.register()

    def check(self) -> None:
        """Fail before writing on missing files, a reversed calendar range or a catalog conflict."""
        paths = [f"{self.source_dir}/{extract.file_name}" for extract in EXTRACTS]
        if missing := [
            path for path in paths if not exists(self.warehouse.spark, path)
        ]:
            raise FileNotFoundError(f"The delivery lacks {', '.join(missing)}")
        self._modelled("dates")
        self.warehouse.check_catalog()

    def land_bronze(self, tables: Iterable[str] = BRONZE_TABLES) -> None:
        """Write each extract to bronze with its fields as raw strings."""
        self._store_all(BRONZE, tables, self._delivered)

    def build_gold(self, tables: Iterable[str] = GOLD_TABLES) -> None:
        """Build the typed gold tables from bronze, along with the date dimension."""
        self._store_all(GOLD, tables, self._modelled)

    def _delivered(self, table: str) -> DataFrame:
        extract = _EXTRACTS_BY_NAME[table]
        return read_extract(
            self.warehouse.spark, self.source_dir, extract, self.dialect
        )

    def _modelled(self, table: str) -> DataFrame:
        if table == "dates":
            return build_calendar(
                self.warehouse.spark, self.calendar_begin, self.calendar_end
            )
        if table == "trips":
            return build_gold_trips(
                self._typed("trips"), self._typed("riders"), self.as_of
            )
        return self._typed(table)

    def _typed(self, table: str) -> DataFrame:
        return apply_extract_schema(
            self.warehouse.read(BRONZE, table), _EXTRACTS_BY_NAME[table]
        )

    def _store_all(
        self, layer: str, tables: Iterable[str], build_table: Callable[[str], DataFrame]
    ) -> None:
        writes = [partial(self._store, layer, table, build_table) for table in tables]
        run_concurrently(self.warehouse.spark, writes)

    def _store(
        self, layer: str, table: str, build_table: Callable[[str], DataFrame]
    ) -> None:
        spark = self.warehouse.spark
        marker_path = f"{self.warehouse.root}/receipts/{layer}-{table}"
        if read_marker(spark, marker_path) == self._signature(layer):
            log.info("Load %s keeps its finished %s %s", self.load_id, layer, table)
            return
        df = build_table(table)
        # Invalidate any earlier load's marker so that a partial write is never treated as complete.
        write_marker(spark, marker_path, "unfinished")
        self.warehouse.overwrite(layer, table, df)
        write_marker(spark, marker_path, self._signature(layer))
        log.info("Load %s stored %s %s", self.load_id, layer, table)

    def _signature(self, layer: str) -> str:
        """Serialize all load parameters that a layer's tables depend on."""
        inputs = [
            self.load_id,
            self.source_dir,
            self.dialect,
            self.warehouse.table_format,
        ]
        if layer == GOLD:
            inputs += [self.as_of, self.calendar_begin, self.calendar_end]
        return json.dumps(inputs, default=str)
