"""Helpers for reading and writing path-based tables and registering them in the catalog."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.sources.files import qualify_path

DEFAULT_FORMAT = "parquet"


class CatalogConflict(ValueError):
    """Raised when a catalog name belongs to a table or view that this job must not replace."""


def read_table(
    spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Read the table stored at ``path``."""
    return spark.read.format(table_format).load(path)


def overwrite_table(
    rows: DataFrame, path: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads from it."""
    rows.write.save(path, format=table_format, mode="overwrite")
    return read_table(rows.sparkSession, path, table_format)


def catalog_name(table: str, database: str | None) -> str:
    """Qualify a table name with ``database``. Unqualified names resolve to the current database."""
    return f"{database}.{table}" if database else table


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database at ``location`` if it does not already exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        args={"database": database, "location": qualify_path(spark, location)},
    )


def is_registered(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether ``name`` is registered at ``path``. Raise if it refers to anything else."""
    if not spark.catalog.tableExists(name):
        return False
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    )
    location = {row.col_name: row.data_type for row in details.collect()}.get(
        "Location"
    )
    candidate_uris = (location, unquote(location)) if location else ()
    if qualify_path(spark, path) not in [
        qualify_path(spark, uri) for uri in candidate_uris
    ]:
        raise CatalogConflict(
            f"{name} stands for {location or 'a view'}, not for {path}"
        )
    return True


def register_table(
    spark: SparkSession, name: str, path: str, table_format: str = DEFAULT_FORMAT
) -> None:
    """Register ``name`` as an external table at ``path``, or refresh it if already registered."""
    if is_registered(spark, name, path):
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(
            name, path=qualify_path(spark, path), source=table_format
        )
