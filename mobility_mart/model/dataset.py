"""The input to every job: a directory of raw tables exposed as the star schema."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.model.calendar import build_calendar
from mobility_mart.model.typed import cast_columns, name_columns, apply_extract_schema
from mobility_mart.schemas import PAYMENTS, RIDERS, STATIONS, TRIPS, Extract
from mobility_mart.session import use_utc
from mobility_mart.sources.csv import extract_from_lines
from mobility_mart.sources.tables import read_table


class Dataset:
    """Lazy, typed views over a directory of ``<table>.parquet`` tables with all-string columns.

    This is the layout of the warehouse's bronze layer. Only the tables a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self._spark = spark
        self._data_dir = data_dir

    def raw(self, extract: Extract) -> DataFrame:
        """Read an extract as raw strings, naming its columns by position."""
        return name_columns(self._read(extract.name), extract)

    def typed(self, extract: Extract) -> DataFrame:
        """Read an extract and cast it to its schema, preserving the row count."""
        return cast_columns(self.raw(extract), extract)

    def delivered(self, extract: Extract) -> DataFrame:
        """Parse an extract's typed rows from the raw lines in ``extract_lines``."""
        return apply_extract_schema(
            extract_from_lines(self.extract_lines, extract), extract
        )

    @cached_property
    def riders(self) -> DataFrame:
        return self.typed(RIDERS)

    @cached_property
    def payments(self) -> DataFrame:
        return self.typed(PAYMENTS)

    @cached_property
    def stations(self) -> DataFrame:
        return self.typed(STATIONS)

    @cached_property
    def trips(self) -> DataFrame:
        return self.typed(TRIPS)

    @cached_property
    def dates(self) -> DataFrame:
        """The reporting calendar."""
        return build_calendar(self._spark)

    @cached_property
    def trip_updates(self) -> DataFrame:
        """The typed change feed of trips."""
        return cast_columns(self._read("trip_updates"), TRIPS)

    @cached_property
    def rider_updates(self) -> DataFrame:
        """The typed change feed of riders."""
        return cast_columns(self._read("rider_updates"), RIDERS)

    @cached_property
    def extract_lines(self) -> DataFrame:
        """Unparsed source file lines: ``line_id``, ``file_name`` and ``line_text``."""
        return self._read("extract_lines")

    def _read(self, table: str) -> DataFrame:
        return read_table(self._spark, f"{self._data_dir}/{table}.parquet")
