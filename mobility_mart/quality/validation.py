"""Validation and quarantine of CSV lines and trips, labeled with the first check they fail."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.model.typed import cast_columns, try_cast_column
from mobility_mart.operators.skew import lookup_join
from mobility_mart.schemas import EXTRACTS, ROUTE_KEYS, TRIPS, Extract
from mobility_mart.session import run_concurrently, use_utc
from mobility_mart.sources.csv import count_fields, is_blank, split_line
from mobility_mart.sources.scratch import ScratchWorkspace
from mobility_mart.sources.tables import overwrite_table

_WIDEST_EXTRACT = max(EXTRACTS, key=lambda extract: len(extract.columns))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` to each invalid line, plus ``bad_column`` if a value is unparseable."""
    use_utc(lines.sparkSession)
    fields = F.col("_fields")
    field_count_diff = F.col("_surplus")
    expected_count = _case_by_file_name(
        {extract: F.lit(len(extract.columns)) for extract in EXTRACTS}
    )
    unparseable_column = _case_by_file_name(
        {extract: _first_unparseable_column("_fields", extract) for extract in EXTRACTS}
    )
    reason = _first_matching_label(
        unknown_file=expected_count.isNull(),
        blank=is_blank("line_text"),
        too_few_fields=field_count_diff < 0,
        too_many_fields=field_count_diff > 0,
        missing_id=fields["_c0"].isNull(),
        unreadable_value=F.col("_unreadable").isNotNull(),
    )
    bad_column = F.when(F.col("reason") == "unreadable_value", F.col("_unreadable"))
    return (
        lines.withColumn("_fields", split_line("line_text", _WIDEST_EXTRACT))
        .withColumns(
            {
                "_surplus": count_fields("line_text") - expected_count,
                "_unreadable": unparseable_column,
            }
        )
        .withColumn("reason", reason)
        .select(*lines.columns, "reason", bad_column.alias("bad_column"))
    )


def validate_and_write_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write valid lines to ``accepted/<extract>`` and rejects to ``quarantine``; return rejects."""
    spark = lines.sparkSession
    with ScratchWorkspace(spark, "lines") as workspace:
        validated = workspace.store(validate_lines(lines))
        valid_lines = validated.filter(F.col("reason").isNull()).select(lines.columns)
        accepted = {
            f"accepted/{extract.name}": valid_lines.filter(
                F.col("file_name") == extract.file_name
            )
            for extract in EXTRACTS
        }
        return _write_accepted_and_quarantined(validated, accepted, out_dir)


def validate_trips(
    raw_trips: DataFrame, riders: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add a ``reason`` to raw trips (named, uncast columns) the load would drop or miscount."""
    use_utc(raw_trips.sparkSession)
    flagged = raw_trips
    station_ids = dict.fromkeys(ROUTE_KEYS, stations.select("station_id"))
    for column, ids in {"rider_id": riders.select("rider_id"), **station_ids}.items():
        known_ids = (
            ids.toDF(column).distinct().withColumn(f"_known_{column}", F.lit(True))
        )
        flagged = lookup_join(
            flagged, known_ids, [column], "left", skewed_like=raw_trips
        )
    start, end = (
        try_cast_column(field.name, field.dataType) for field in TRIPS.typed_fields
    )
    unknown_start_station, unknown_end_station = (
        F.isnotnull(name) & F.isnull(f"_known_{name}") for name in ROUTE_KEYS
    )
    reason = _first_matching_label(
        missing_id=F.isnull("trip_id"),
        bad_start=F.isnull("_start"),
        bad_end=F.isnull("_end"),
        ends_before_start=F.col("_end") < F.col("_start"),
        unknown_rider=F.isnull("_known_rider_id"),
        unknown_station=unknown_start_station | unknown_end_station,
    )
    with_timestamps = flagged.withColumns({"_start": start, "_end": end})
    return with_timestamps.select(*TRIPS.columns, reason.alias("reason"))


def validate_and_write_trips(
    raw_trips: DataFrame, riders: DataFrame, stations: DataFrame, out_dir: str
) -> DataFrame:
    """Write typed valid trips to ``accepted`` and rejects to ``quarantine``; return rejects."""
    with ScratchWorkspace(raw_trips.sparkSession, "trips") as workspace:
        validated = workspace.store(validate_trips(raw_trips, riders, stations))
        valid_trips = cast_columns(
            validated.filter(F.col("reason").isNull()).drop("reason"), TRIPS
        )
        return _write_accepted_and_quarantined(
            validated, {"accepted": valid_trips}, out_dir
        )


def _write_accepted_and_quarantined(
    validated: DataFrame, accepted: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    tables = {"quarantine": validated.filter(F.col("reason").isNotNull()), **accepted}
    writes = [
        partial(overwrite_table, df, f"{out_dir}/{name}") for name, df in tables.items()
    ]
    quarantined, *_ = run_concurrently(validated.sparkSession, writes)
    return quarantined


def _first_matching_label(**conditions: Column) -> Column:
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def _case_by_file_name(values: Mapping[Extract, Column]) -> Column:
    file_name = F.col("file_name")
    return F.coalesce(
        *[F.when(file_name == e.file_name, value) for e, value in values.items()]
    )


def _first_unparseable_column(struct_column: str, extract: Extract) -> Column:
    cast_failures = {}
    for field in extract.typed_fields:
        field_path = f"{struct_column}._c{extract.columns.index(field.name)}"
        cast_failures[field.name] = (
            F.isnotnull(field_path)
            & try_cast_column(field_path, field.dataType).isNull()
        )
    return _first_matching_label(**cast_failures)
