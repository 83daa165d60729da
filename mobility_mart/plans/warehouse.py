"""Storage paths and catalog names for warehouse tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.functions.numbers import total
from mobility_mart.operators.sizing import fits_one_task, repartition_by_size
from mobility_mart.operators.skew import is_hot_key
from mobility_mart.schemas import EXTRACTS
from mobility_mart.session import run_concurrently
from mobility_mart.sources import tables

BRONZE = "bronze"
GOLD = "gold"
BRONZE_TABLES = tuple(extract.name for extract in EXTRACTS)
GOLD_TABLES = (*BRONZE_TABLES, "dates")


@dataclass(frozen=True)
class Warehouse:
    """Bronze (raw strings) and gold (typed) tables stored under ``root``.

    Gold tables are registered as ``dim_<table>`` in ``database``, which defaults to the session's
    current database. ``table_format`` is any self-describing format the cluster can read and write.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    table_format: str = tables.DEFAULT_FORMAT

    def path(self, layer: str, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer}/{table}.{self.table_format}"

    def catalog_name(self, table: str) -> str:
        """Return the catalog name of a gold table."""
        return tables.catalog_name(f"dim_{table}", self.database)

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table from its storage path."""
        return tables.read_table(self.spark, self.path(layer, table), self.table_format)

    def gold_by_name(self) -> dict[str, DataFrame]:
        """Read the gold tables from storage, keyed by unqualified catalog name."""
        return {f"dim_{table}": self.read(GOLD, table) for table in GOLD_TABLES}

    def overwrite(self, layer: str, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        return tables.overwrite_table(rows, self.path(layer, table), self.table_format)

    def append_gold(self, table: str, rows: DataFrame) -> None:
        """Append rows to a gold table and refresh its catalog entry, if it has one."""
        name = self.catalog_name(table)
        path = self.path(GOLD, table)
        rows.write.save(path, format=self.table_format, mode="append")
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)

    def check_catalog(self, gold_tables: Iterable[str] = GOLD_TABLES) -> None:
        """Raise if a catalog name points to another location. Call before modifying any data."""
        for table in gold_tables:
            tables.is_registered(
                self.spark, self.catalog_name(table), self.path(GOLD, table)
            )

    def register(self, gold_tables: Iterable[str] = GOLD_TABLES) -> None:
        """Register stored gold tables in the catalog, refreshing any existing entries."""
        if self.database:
            tables.create_database(self.spark, self.database, f"{self.root}/{GOLD}")
        for table in gold_tables:
            name = self.catalog_name(table)
            path = self.path(GOLD, table)
            tables.register_table(self.spark, name, path, self.table_format)

    def store_gold(self, **gold_tables: DataFrame) -> None:
        """Overwrite and register the given gold tables."""
        self.check_catalog(gold_tables)
        writes = [
            partial(self.overwrite, GOLD, table, df)
            for table, df in gold_tables.items()
        ]
        run_concurrently(self.spark, writes)
        self.register(gold_tables)

    def describe_catalog(self) -> DataFrame:
        """Return each catalog column's position, data type, table row count and non-null count."""
        return union_by_name(
            _describe_columns(
                f"dim_{table}", self.spark.table(self.catalog_name(table))
            )
            for table in GOLD_TABLES
        )

    def count_stored(self) -> DataFrame:
        """Count the rows and distinct ids in each of the nine stored tables."""
        count_jobs = [
            partial(_count_rows, layer, table, self.read(layer, table))
            for layer, layer_tables in ((BRONZE, BRONZE_TABLES), (GOLD, GOLD_TABLES))
            for table in layer_tables
        ]
        return union_by_name(run_concurrently(self.spark, count_jobs))


def _describe_columns(table: str, rows: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_filled"),
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    return rows.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))


def _count_rows(layer: str, table: str, rows: DataFrame) -> DataFrame:
    return _count_rows_per_id(rows.select(F.col(rows.columns[0]).alias("id"))).agg(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        total(F.col("count")).alias("n_rows"),
        F.count("id").alias("n_keys"),
    )


def _count_rows_per_id(ids: DataFrame) -> DataFrame:
    """Return the exact ``count`` per ``id``, keeping task size bounded as the table grows.

    Large inputs are repartitioned before aggregation, except hot keys, which would overload a task.
    """
    subsets, n_rows = [ids], ids.count()
    if not fits_one_task(n_rows):
        is_hot = is_hot_key(ids, ["id"])
        subsets = [
            ids.filter(is_hot),
            repartition_by_size(ids.filter(~is_hot), ["id"], n_rows),
        ]
    return union_by_name(subset.groupBy("id").count() for subset in subsets)
