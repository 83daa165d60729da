"""General-purpose DataFrame helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).filter(F.lit(False))


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        reduce(operator.and_, [F.col(name).isNotNull() for name in columns])
    )


def sort_in_single_partition(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort a small report in one partition, avoiding the sampling job that ``orderBy`` triggers."""
    return df.repartition(1).sortWithinPartitions(*sort_cols)
