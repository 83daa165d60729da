"""Entity resolution for accounts that belong to the same person or household."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.operators.components import connected_components
from mobility_mart.operators.graph import label_groups_by_min_node
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import ScratchWorkspace

# Two rows are linked if they match on every column of either rule.
MATCH_RULES = (
    ("last_name", "rider_address"),
    ("first_name", "last_name", "birthday_date"),
)


def linked_accounts(riders: DataFrame) -> DataFrame:
    """Label each account with the minimum rider id and size of its connected component.

    Accounts that share a match key are linked only to the one with the minimum id, so a placeholder
    value shared by millions produces a star graph rather than a quadratic number of edges.
    """
    valid_riders = drop_nulls(riders, "rider_id")
    match_keys = F.explode(F.array([_match_key(rule) for rule in MATCH_RULES])).alias(
        "match_key"
    )
    rider_keys = drop_nulls(valid_riders.select("rider_id", match_keys), "match_key")
    with ScratchWorkspace(riders.sparkSession, "households") as workspace:
        shared_keys = workspace.store(
            rider_keys.groupBy("match_key")
            .agg(
                F.min("rider_id").alias("first_id"), F.max("rider_id").alias("last_id")
            )
            .filter(F.col("first_id") != F.col("last_id"))
        )
        edges = lookup_join(rider_keys, shared_keys, ["match_key"]).select(
            "rider_id", "first_id"
        )
        groups = label_groups_by_min_node(
            connected_components(edges.toDF("src", "dst"))
        )
    return (
        valid_riders.select("rider_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "rider_id"), "rider_id", "left")
        .select(
            "rider_id",
            F.coalesce("group_id", "rider_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _match_key(columns: tuple[str, ...]) -> Column:
    """Return an array of the trimmed, lowercased values, or null if any is null or empty."""
    values = F.array([F.coalesce(F.lower(F.trim(name)), F.lit("")) for name in columns])
    return F.when(~F.array_contains(values, ""), values)
