"""Ordered window calculations over groups too large for one task.

Each group is split into contiguous slices along its sort order. The window is evaluated per slice,
then combined with values carried over from the other slices via a summary of one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mobility_mart.operators.skew import is_hot_key

_SLICE = "_slice"
_SLICE_SECONDS = 900
_NULL_TIME_SLICE = -(1 << 62)


def time_slices(timestamp_col: str) -> Column:
    """Return a 15-minute slice ID. Null timestamps sort first, matching ascending order."""
    return F.coalesce(
        F.floor(F.unix_seconds(timestamp_col) / _SLICE_SECONDS), F.lit(_NULL_TIME_SLICE)
    )


def hot_key_slices(df: DataFrame, keys: Sequence[str], timestamp_col: str) -> Column:
    """Return a time slice ID for hot keys in ``df``, and null (unsliced) for all other keys."""
    return F.when(is_hot_key(df, keys), time_slices(timestamp_col))


def apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_id: Column,
    *,
    running_total: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named window columns, partitioned by ``keys`` and sorted ascending by ``order_by``.

    * ``running_total``: the cumulative sum, including the current row and its ties.
    * ``previous``: the nearest non-null value in an earlier row.
    * ``following``: the nearest non-null value in a later row.

    ``slice_id`` must be non-decreasing in sort order and equal for tied rows. It may be null for
    an entire group, in which case the group is processed unsliced and needs no summary.
    """
    running_total = running_total or {}
    previous = previous or {}
    following = following or {}
    sliced_df = df.withColumn(_SLICE, slice_id)
    slice_keys = [*keys, _SLICE]

    local_exprs = {}
    summary_exprs = {}
    carry_exprs = {}
    output_exprs = {}
    for name, value in running_total.items():
        carry_col = f"_carried_{name}"
        local_exprs[name] = F.sum(value).over(
            Window.partitionBy(*slice_keys).orderBy(*order_by)
        )
        summary_exprs[carry_col] = F.sum(value)
        carry_exprs[carry_col] = F.sum(carry_col).over(
            _preceding_rows_window(keys, [F.asc(_SLICE)])
        )
        output_exprs[name] = F.coalesce(name, F.lit(0)) + F.coalesce(
            carry_col, F.lit(0)
        )
    for exprs, sort_fn, agg_fn in (
        (previous, F.asc, F.max_by),
        (following, F.desc, F.min_by),
    ):
        for name, value in exprs.items():
            carry_col = f"_carried_{name}"
            row_window = _preceding_rows_window(
                slice_keys, [sort_fn(column) for column in order_by]
            )
            slice_window = _preceding_rows_window(keys, [sort_fn(_SLICE)])
            local_exprs[name] = F.last(value, ignorenulls=True).over(row_window)
            summary_exprs[carry_col] = agg_fn(
                value, F.when(value.isNotNull(), F.struct(*order_by))
            )
            carry_exprs[carry_col] = F.last(carry_col, ignorenulls=True).over(
                slice_window
            )
            output_exprs[name] = F.coalesce(name, carry_col)

    carry_df = (
        sliced_df.filter(F.col(_SLICE).isNotNull())
        .groupBy(*slice_keys)
        .agg(*[value.alias(name) for name, value in summary_exprs.items()])
        .withColumns(carry_exprs)
    )
    result_df = (
        sliced_df.withColumns(local_exprs)
        .join(carry_df, slice_keys, "left")
        .withColumns(output_exprs)
    )
    return result_df.select(*df.columns, *output_exprs)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
