"""Rider membership and address history, built from the rider table and its change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.functions.measures import relation_type
from mobility_mart.model.dimensions import build_accounts
from mobility_mart.operators.changes import get_latest_changes
from mobility_mart.operators.sliced_window import hot_key_slices, apply_sliced_window
from mobility_mart.sources.scratch import materialize

UNKNOWN = "Unknown"


def build_rider_states(riders: DataFrame, rider_updates: DataFrame) -> DataFrame:
    """Return every reported rider ``state`` with its ``valid_from`` (null for the initial load).

    Updates for the same rider and timestamp are deduplicated, keeping the last one logged.
    """
    initial_states = build_accounts(riders).select(
        "rider_id", _state_struct(F.lit(False))
    )
    updated_states = get_latest_changes(rider_updates, "rider_id", "changed_at").select(
        "rider_id",
        _state_struct(F.col("is_deleted")),
        F.col("changed_at").alias("valid_from"),
    )
    return union_by_name([initial_states, updated_states])


def detect_state_changes(states: DataFrame, slices: Column) -> DataFrame:
    """Keep states that differ from the rider's previous one, added as ``before`` (null if none)."""
    state = F.col("state")
    with_previous = apply_sliced_window(
        states, ["rider_id"], ["valid_from"], slices, previous={"before": state}
    )
    return with_previous.filter(~state.eqNullSafe(F.col("before")))


def rider_history(riders: DataFrame, rider_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with numbered versions of each rider's membership and address.

    Deleting an account closes its current version without adding a new one.
    """
    slices = hot_key_slices(rider_updates, ["rider_id"], "valid_from")
    changes = detect_state_changes(
        build_rider_states(riders, rider_updates), slices
    ).drop("before")
    is_not_deleted = ~F.col("state.is_erased")
    versions = apply_sliced_window(
        materialize(changes, "rider-changes"),
        ["rider_id"],
        ["valid_from"],
        slices,
        running_total={"version": is_not_deleted.cast("int")},
        following={"valid_to": F.col("valid_from")},
    )
    return versions.filter(is_not_deleted).select(
        "rider_id",
        F.col("version").cast("int"),
        "state.relation_type",
        "state.rider_address",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def relation_type_from_state(state_col: str) -> Column:
    """Return a state's membership type, or ``Unknown`` for a deleted account or a null state."""
    return F.coalesce(f"{state_col}.relation_type", F.lit(UNKNOWN))


def with_relation_type_as_of(
    facts: DataFrame, timestamp_col: str, states: DataFrame, slices: Column
) -> DataFrame:
    """Add the rider's ``relation_type`` as of ``timestamp_col`` to each fact, or ``Unknown``.

    The as-of join unions facts and states and runs a window partitioned into ``slices``, which
    avoids joining each fact to all of its rider's states.
    """
    relations = states.select(
        "rider_id",
        F.col("valid_from").alias(timestamp_col),
        F.lit(False).alias("_is_fact"),
        relation_type_from_state("state").alias("_relation"),
    )
    timeline = apply_sliced_window(
        union_by_name([facts.withColumn("_is_fact", F.lit(True)), relations]),
        ["rider_id"],
        [timestamp_col, "_is_fact"],
        slices,
        previous={"relation_type": F.col("_relation")},
    )
    enriched_facts = timeline.filter("_is_fact").select(*facts.columns, "relation_type")
    return enriched_facts.fillna({"relation_type": UNKNOWN})


def _state_struct(is_deleted: Column) -> Column:
    return F.struct(
        is_deleted.alias("is_erased"),
        F.when(~is_deleted, relation_type()).alias("relation_type"),
        F.when(~is_deleted, F.col("rider_address")).alias("rider_address"),
    ).alias("state")
