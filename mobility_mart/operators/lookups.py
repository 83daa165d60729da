"""Look up stored rows by a batch's keys without shuffling the rest of the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.operators.skew import lookup_join

_MAX_PUSHDOWN_KEYS = 1_000
# Parquet prunes pages per value for IN lists up to this size, but only by min/max for longer ones.
_IN_FILTER_THRESHOLD = 10


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose string ``key`` appears in ``batch``.

    Small key sets are pushed down as a filter, so scans of a sorted table skip non-matching pages.
    Larger sets use a semi-join, which broadcasts the keys if they fit the session's threshold.
    """
    batch_keys = drop_nulls(batch, key).select(key).distinct()
    key_values = [value for (value,) in batch_keys.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > _MAX_PUSHDOWN_KEYS:
        return lookup_join(table, batch_keys, [key], "left_semi").select(table.columns)
    return table.filter(
        _build_in_filter(key, key_values) if key_values else F.lit(False)
    )


def _build_in_filter(key: str, values: list[str]) -> Column:
    # Build a single SQL expression, since F.lit would make one JVM call per value.
    literals = [f"string(X'{value.encode().hex()}')" for value in sorted(values)]
    chunks = [
        literals[start : start + _IN_FILTER_THRESHOLD]
        for start in range(0, len(values), _IN_FILTER_THRESHOLD)
    ]
    pushdown_filter = " OR ".join(
        f"`{key}` IN ({', '.join(chunk)})" for chunk in chunks
    )
    return F.expr(f"`{key}` IN ({', '.join(literals)}) AND ({pushdown_filter})")
