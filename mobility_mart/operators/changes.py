"""Apply change data capture (CDC) feeds in which each change contains the full new row.

Rows retain the ``update_id``, ``changed_at`` and ``is_deleted`` of their latest change, and deletes
are kept as tombstones. This makes applying changes idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.operators.skew import lookup_join
from mobility_mart.schemas import CHANGE_HEADER


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per non-null key, ordered by ``changed_at``, then ``update_id``."""
    value_columns = [name for name in changes.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct("changed_at", "update_id"))
    return (
        drop_nulls(changes, *keys)
        .groupBy(*keys)
        .agg(latest.alias("_latest"))
        .select(*keys, "_latest.*")
    )


def split_change_log(changes: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a change log into at most ``max_batches`` consecutive ``update_id`` ranges."""
    min_id, max_id = changes.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    ids_per_batch = (max_id - min_id) // max_batches + 1
    return [
        changes.filter(
            F.col("update_id").between(start, min(start + ids_per_batch - 1, max_id))
        )
        for start in range(min_id, max_id + 1, ids_per_batch)
    ]


def with_null_change_columns(df: DataFrame) -> DataFrame:
    """Add null CDC metadata columns to an initial load."""
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in CHANGE_HEADER})


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert changes, replacing all rows of a changed key with its latest stored or new change."""
    has_prior_change = F.col("update_id").isNotNull()
    changed_keys = changes.select(key).distinct()
    unchanged = lookup_join(
        target.filter(~has_prior_change), changed_keys, [key], "left_anti"
    )
    all_changes = target.filter(has_prior_change).unionByName(changes)
    return unchanged.unionByName(get_latest_changes(all_changes, key))


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out rows marked as deleted."""
    return df.filter(~F.col("is_deleted").eqNullSafe(True))
