"""Column profiling for raw extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.functions.numbers import total
from mobility_mart.model.typed import try_cast_column
from mobility_mart.operators.sizing import fits_one_task, repartition_by_size
from mobility_mart.operators.skew import is_hot_key
from mobility_mart.schemas import Extract

_APPROX_DISTINCT_RSD = 0.1


def profile_columns(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return each column's row, null, unparseable and exact distinct counts, and maximum length.

    (column, value) pairs are counted first, so each distinct value is parsed only once.
    """
    # Zero-count rows keep the columns of an empty table in the profile.
    column_names = F.explode(F.lit(extract.columns)).alias("column_name")
    zero_counts = raw.sparkSession.range(1).select(
        column_names, F.lit(0).alias("count")
    )

    text, count = F.col("text"), F.col("count")
    is_unparseable = F.coalesce(
        *[
            F.when(
                F.col("column_name") == field.name,
                try_cast_column("text", field.dataType).isNull(),
            )
            for field in extract.typed_fields
        ]
    )
    return (
        _count_values(raw.select(*extract.columns))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(F.lit(extract.name).alias("table_name"), "column_name")
        .agg(
            total(count).alias("n_rows"),
            total(F.when(text.isNull(), count)).alias("n_null"),
            total(F.when(text.isNotNull() & is_unparseable, count)).alias(
                "n_unreadable"
            ),
            F.count(text).alias("n_distinct"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def _count_values(raw: DataFrame) -> DataFrame:
    """Return the exact ``count`` per ``column_name`` and ``text``.

    Low-cardinality columns share one scan with map-side aggregation. A first pass estimates
    cardinality to identify them. The estimate only affects load balancing, never the result.
    """
    estimates = [
        F.approx_count_distinct(name, _APPROX_DISTINCT_RSD).alias(name)
        for name in raw.columns
    ]
    cardinalities = raw.agg(*estimates).first().asDict()
    low_cardinality = [name for name, n in cardinalities.items() if fits_one_task(n)]
    counts = [
        _count_high_cardinality_values(raw, name, n)
        for name, n in cardinalities.items()
        if name not in low_cardinality
    ]
    if low_cardinality:
        unpivoted = raw.unpivot([], low_cardinality, "column_name", "text")
        counts.append(unpivoted.groupBy("column_name", "text").count())
    return union_by_name(counts)


def _count_high_cardinality_values(
    raw: DataFrame, column: str, cardinality: int
) -> DataFrame:
    """Count the values of a column whose distinct values do not fit in a scan task's memory.

    Values are repartitioned before aggregation, except hot keys, which would overload a task.
    """
    values = raw.select(F.col(column).alias("text"))
    is_hot = is_hot_key(values, ["text"])
    subsets = [
        values.filter(is_hot),
        repartition_by_size(values.filter(~is_hot), ["text"], cardinality),
    ]
    counts = union_by_name(subset.groupBy("text").count() for subset in subsets)
    return counts.withColumn("column_name", F.lit(column))
