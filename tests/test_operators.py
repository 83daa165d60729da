"""Tests for distributed operators, compared with brute-force results on small datasets."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from mobility_mart.operators.clustering import k_means
from mobility_mart.operators.intervals import expand_range, merge_intervals
from mobility_mart.operators.quantiles import exact_percentiles
from mobility_mart.operators.ranking import rank_globally
from mobility_mart.operators.skew import lookup_join, partitions_per_key
from mobility_mart.operators.sliced_window import hot_key_slices, apply_sliced_window
from mobility_mart.operators.spatial import PlaceGrid
from mobility_mart.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(0, 30_000, numPartitions=32).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    facts = skewed_facts(spark)
    lookup = spark.range(400).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    expected = collect_rows(facts.join(lookup, "key", how))
    assert_same_rows(collect_rows(lookup_join(facts, lookup, ["key"], how)), expected)


def test_salted_join_distributes_duplicate_rows(spark, no_broadcast, configure):
    configure({"spark.sql.shuffle.partitions": 32})
    facts = skewed_facts(spark).drop("id")
    joined = lookup_join(facts, spark.range(500).toDF("key"), ["key"], "left")
    partition_counts = Counter(collect_rows(joined.select(F.spark_partition_id())))
    assert max(partition_counts.values()) < 30_000 / 8


def test_only_hot_keys_get_multiple_partitions(spark):
    facts = skewed_facts(spark)
    partitions_by_key = dict(
        collect_rows(facts.select("key", partitions_per_key(facts, ["key"])).distinct())
    )
    assert {key for key, n in partitions_by_key.items() if n > 1} == {0, None}


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_sliced_window_matches_native_window(spark):
    df = spark.range(600).select(
        (F.col("id") % 3).alias("key"),
        F.col("id").alias("at"),
        F.when(F.xxhash64("id") % 11 == 0, F.col("id") - 300).alias("value"),
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("at")
    expected = df.select(
        "*",
        F.zeroifnull(F.sum(value).over(window)),
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first(value, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    result = apply_sliced_window(
        df,
        ["key"],
        ["at"],
        F.when(F.col("key") > 0, F.floor(F.col("at") / 20)),
        running_total={"total": value},
        previous={"before": value},
        following={"after": value},
    )
    assert_same_rows(collect_rows(result), collect_rows(expected))


def test_only_hot_keys_are_sliced(spark):
    facts = skewed_facts(spark).withColumn("at", F.timestamp_seconds("id"))
    slice_counts = facts.groupBy(
        "key", hot_key_slices(facts, ["key"], "at").alias("slice")
    ).count()
    assert {
        key for key, slice_id, _ in collect_rows(slice_counts) if slice_id is not None
    } == {0, None}
    # Key 0 has a third of the rows in a 900-second slice, plus one row where id % 500 is also 0.
    assert max(size for _, _, size in collect_rows(slice_counts)) == 301


def test_global_ranking_handles_skewed_sort_key(spark, no_broadcast):
    df = spark.range(2_000).withColumn("score", F.least(F.col("id") % 9, F.lit(5)))
    ranked = rank_globally(df, ["score", "id"], {"so_far": F.col("score")})
    window = Window.orderBy("score", "id")
    expected = df.select("*", F.row_number().over(window), F.sum("score").over(window))
    assert_same_rows(collect_rows(ranked), collect_rows(expected))


@few_examples
@given(
    st.lists(
        st.integers(-3, 3) | st.integers(-300_000, 300_000), min_size=1, max_size=120
    )
)
def test_percentiles_are_exact(spark, values):
    percentiles = {f"p{percent}": percent for percent in (1, 25, 50, 99, 100)}
    df = spark.createDataFrame(
        [("all", n) for n in [*values, None]], "key string, n long"
    )
    sorted_values = sorted(values)
    expected = [
        sorted_values[math.ceil(len(values) * p / 100) - 1]
        for p in percentiles.values()
    ]
    result = exact_percentiles(df, ["key"], "n", percentiles)
    assert collect_rows(result) == [("all", len(values), *expected)]


@few_examples
@given(
    st.lists(st.tuples(st.integers(-90, 90), st.integers(0, 9)), max_size=30),
    st.integers(0, 6),
)
def test_merge_intervals_matches_sweep_line(spark, starts_and_lengths, max_gap):
    intervals = sorted((start, start + length) for start, length in starts_and_lengths)
    expected = []
    for start, end in intervals:
        if expected and start - expected[-1][1] <= max_gap:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))
    df = spark.createDataFrame(intervals, "first long, last long").withColumn(
        "n", F.lit(1)
    )
    assert_same_rows(collect_rows(merge_intervals(df, [], max_gap, ["n"])), expected)


def test_expand_range_handles_long_and_empty_ranges(spark):
    ranges = spark.createDataFrame(
        [(-5, 25_000), (7, 7), (3, 2)], "low long, high long"
    )
    expanded = expand_range(ranges, ranges.low, ranges.high, "n")
    assert_same_rows(
        collect_rows(expanded, "n"), [(n,) for n in [*range(-5, 25_001), 7]]
    )


@pytest.mark.parametrize("per_cell", [4, 1_000])
def test_place_grid_matches_brute_force_search(spark, per_cell):
    rng = random.Random(1)
    clusters = [
        (43.5, -38.4, 0.01),
        (43.5, -38.4, 0.0001),
        (0.0, 179.99, 0.01),
        (0.0, -180.0, 0.01),
    ]
    places = [(90.0, 0.0), (89.999, 120.0), (-60.0, 30.0)] + [
        (lat + rng.uniform(0, spread), long + rng.uniform(0, spread))
        for lat, long, spread in clusters
        for _ in range(60)
    ]
    lat, long = np.radians(places).T
    points = np.stack(
        [np.cos(lat) * np.cos(long), np.cos(lat) * np.sin(long), np.sin(lat)], axis=1
    )
    distances_km = (
        2 * 6371 * np.arcsin(np.linalg.norm(points[:, None] - points, axis=2) / 2)
    )
    expected_totals = (distances_km <= 0.5) @ np.arange(len(places))
    np.fill_diagonal(distances_km, np.inf)

    schema = "n long, place struct<lat: double, long: double>"
    df = spark.createDataFrame(enumerate(places), schema)
    grid = PlaceGrid(materialize(df, "places"), 0.5, per_cell)
    assert dict(collect_rows(grid.totals_within("n"))) == dict(
        zip(places, expected_totals)
    )
    assert dict(collect_rows(grid.nearest())) == pytest.approx(
        dict(zip(places, distances_km.min(axis=1)))
    )


@pytest.mark.parametrize("is_weighted", [False, True])
@pytest.mark.parametrize("different", [1, 3, 4, 9])
def test_k_means_cluster_count_is_min_of_k_and_distinct_points(
    spark, different, is_weighted
):
    position = F.when(F.col("id") < different, F.col("id")).otherwise(0).cast("double")
    points = spark.range(300).withColumn("features", F.array(position, -position))
    clustered = k_means(points, 4, F.col("id") + 1 if is_weighted else None)
    assert set(collect_rows(clustered, "cluster")) == {
        (n,) for n in range(min(4, different))
    }
