"""Publish each table atomically, so concurrent readers see either its old or its new version.

Overwriting a Parquet directory deletes files that readers may be using. Instead, each publish
writes an immutable, numbered release directory, and catalog views point to the active release.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.session import run_concurrently
from mobility_mart.sources.files import (
    list_names,
    qualify_path,
    read_marker,
    write_marker,
)
from mobility_mart.sources.tables import CatalogConflict, catalog_name, create_database


@dataclass(frozen=True)
class Releases:
    """Versioned releases of a set of tables under ``root``. Assumes a single writer.

    Releases are never deleted here, since only the operator knows how long reports may keep reading
    an old one. Use ``expired`` to list the directories eligible for cleanup.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write ``tables`` as a new release, switch their views to it and return its number.

        If any write fails, no views are updated.
        """
        for table in tables:
            self._refuse_stored_table(catalog_name(table, self.database))
        release = max(self._numbers(), default=0) + 1
        writes = [
            partial(df.write.parquet, self._path(release, table))
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
        write_marker(self.spark, self._path(release, "_complete"), " ".join(tables))
        self.activate(release)
        return release

    def activate(self, release: int) -> None:
        """Point the views at a complete release, e.g. to roll back or resume a failed switch."""
        tables = self._tables(release)
        write_marker(self.spark, f"{self.root}/_active", str(release))
        if self.database:
            create_database(self.spark, self.database, self.root)
        for table in tables:
            view_name = catalog_name(table, self.database)
            escaped_path = qualify_path(self.spark, self._path(release, table)).replace(
                "`", "``"
            )
            # ALTER is a single catalog update; CREATE OR REPLACE would briefly drop the view.
            command = "ALTER" if self.spark.catalog.tableExists(view_name) else "CREATE"
            self.spark.sql(
                f"{command} VIEW IDENTIFIER(:name) AS SELECT * FROM parquet.`{escaped_path}`",
                args={"name": view_name},
            )

    def complete(self) -> list[int]:
        """Return the numbers of all fully written releases, oldest first."""
        return [
            release
            for release in self._numbers()
            if self._contents(release) is not None
        ]

    def expired(self, keep: int = 2) -> list[str]:
        """Return the directories of releases older than the last ``keep`` complete releases.

        Includes failed releases. The active release (e.g. after a rollback) and the latest release
        containing each table are always retained.
        """
        if keep < 1:
            raise ValueError("At least one release has to be kept")
        completed = self.complete()
        latest_by_table = {
            table: release for release in completed for table in self._tables(release)
        }
        active = int(read_marker(self.spark, f"{self.root}/_active") or 0)
        retention_cutoff = min(completed[-keep:], default=0)
        return [
            self._folder(release)
            for release in self._numbers()
            if release < retention_cutoff
            and release not in (active, *latest_by_table.values())
        ]

    def open(self, release: int) -> dict[str, DataFrame]:
        """Read all tables in a release as a consistent snapshot."""
        return {
            table: self.spark.read.parquet(self._path(release, table))
            for table in self._tables(release)
        }

    def _refuse_stored_table(self, name: str) -> None:
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "VIEW":
            raise CatalogConflict(f"{name} exists and is not a catalog view")

    def _tables(self, release: int) -> list[str]:
        manifest = self._contents(release)
        if manifest is None:
            raise ValueError(
                f"Release {release} under {self.root} is absent or incomplete"
            )
        return manifest.split()

    def _contents(self, release: int) -> str | None:
        return read_marker(self.spark, self._path(release, "_complete"))

    def _numbers(self) -> list[int]:
        return sorted(
            int(name) for name in list_names(self.spark, self.root) if name.isdigit()
        )

    def _path(self, release: int, name: str) -> str:
        return f"{self._folder(release)}/{name}"

    def _folder(self, release: int) -> str:
        return f"{self.root}/{release:06d}"
