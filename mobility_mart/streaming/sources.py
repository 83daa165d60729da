"""Streaming file sources. Files must land in the input directory atomically, e.g. by a move."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from mobility_mart.model.typed import cast_columns, apply_extract_schema
from mobility_mart.schemas import CHANGE_HEADER, TEXT, Extract
from mobility_mart.sources.csv import PLAIN_CSV, CsvDialect

# Approximate size of each micro-batch when processing a backlog.
DEFAULT_BATCH_BYTES = 8 << 30


def stream_bronze(
    spark: SparkSession,
    input_dir: str,
    extract: Extract,
    dialect: CsvDialect = PLAIN_CSV,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream an extract's headerless CSV files as raw string columns."""
    return (
        _create_stream_reader(spark, extract.bronze_schema, batch_bytes)
        .options(**dialect.options)
        .csv(input_dir)
    )


def stream_typed(
    spark: SparkSession,
    input_dir: str,
    extract: Extract,
    dialect: CsvDialect = PLAIN_CSV,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream an extract's headerless CSV files as typed rows."""
    return apply_extract_schema(
        stream_bronze(spark, input_dir, extract, dialect, batch_bytes), extract
    )


def stream_parquet(
    spark: SparkSession,
    input_dir: str,
    extract: Extract,
    header_fields: Sequence[StructField] = (),
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files with ``header_fields`` and an extract's string columns as typed rows."""
    schema = StructType(
        [*header_fields, *[StructField(name, TEXT) for name in extract.columns]]
    )
    return cast_columns(
        _create_stream_reader(spark, schema, batch_bytes).parquet(input_dir), extract
    )


def stream_changes(
    spark: SparkSession,
    input_dir: str,
    extract: Extract,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream an extract's Parquet change feed as typed change records."""
    return stream_parquet(spark, input_dir, extract, CHANGE_HEADER.fields, batch_bytes)


def _create_stream_reader(
    spark: SparkSession, schema: StructType, batch_bytes: int
) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest one.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)
