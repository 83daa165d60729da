"""Helpers shared by the graph algorithms. A graph is a table of edges from ``src`` to ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.operators.skew import lookup_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, scanning the input only once."""
    directions = [
        F.struct(F.col(src_col).alias("src"), F.col(dst_col).alias("dst"))
        for src_col, dst_col in (("src", "dst"), ("dst", "src"))
    ]
    return edges.select(
        F.inline(F.array(directions)), *edges.drop("src", "dst").columns
    )


def relabel_nodes(df: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in ``columns`` with their ``group``, leaving unmatched nodes unchanged."""
    input_df = df
    for column in columns:
        mapping = groups.select(
            F.col("node").alias(column), F.col("group").alias("_group")
        )
        mapped = lookup_join(df, mapping, [column], "left", skewed_like=input_df)
        df = mapped.withColumn(column, F.coalesce("_group", column)).select(
            input_df.columns
        )
    return df


def label_groups_by_min_node(groups: DataFrame) -> DataFrame:
    """Replace the arbitrary ``group`` with ``group_id`` (minimum node id) and ``group_size``."""
    labels = groups.groupBy("group").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(groups, labels, ["group"]).drop("group")
