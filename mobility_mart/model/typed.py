"""Apply column names and types to all-string bronze data, without cleaning or deduplicating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampType

from mobility_mart.schemas import Extract
from mobility_mart.session import use_utc


def name_columns(bronze: DataFrame, extract: Extract) -> DataFrame:
    """Rename columns by position, raising ``ValueError`` if the column count does not match."""
    if len(bronze.columns) != len(extract.columns):
        raise ValueError(
            f"{extract.name} needs {len(extract.columns)} columns, but has {len(bronze.columns)}"
        )
    return bronze.toDF(*extract.columns)


def try_cast_column(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for unparseable values.

    Dates and timestamps outside the years 1 to 9999 also become null. Otherwise Spark would parse
    a misplaced id such as 1234567 as a year, which breaks downstream date arithmetic.
    """
    if not isinstance(data_type, (DateType, TimestampType)):
        return F.col(column).try_cast(data_type)
    sql_type = data_type.simpleString()
    # Fast path: nearly all values start with an in-range year and are parsed only once.
    has_safe_year = (
        f"substring({column}, 5, 1) = '-' AND {column} >= '1' AND {column} < '9'"
    )
    cast_expr = f"try_cast({column} AS {sql_type})"
    in_range = f"{cast_expr} >= {sql_type} '0001-01-01' AND {cast_expr} < {sql_type} '+10000-01-01'"
    return F.expr(
        f"try_cast(if({has_safe_year} OR {in_range}, {column}, NULL) AS {sql_type})"
    )


def cast_columns(df: DataFrame, extract: Extract) -> DataFrame:
    """Cast the extract's columns and pass any others through. Unparseable values become null.

    Sets the session time zone to UTC, because timestamps without an offset are in UTC.
    """
    use_utc(df.sparkSession)
    return df.withColumns(
        {
            field.name: try_cast_column(field.name, field.dataType)
            for field in extract.typed_fields
        }
    )


def apply_extract_schema(bronze: DataFrame, extract: Extract) -> DataFrame:
    """Rename and cast the columns of a bronze table or stream."""
    return cast_columns(name_columns(bronze, extract), extract)
