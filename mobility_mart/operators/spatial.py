"""Exact geospatial radius totals and nearest-neighbour search using equi-joins on grid cells."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.functions.geo import (
    EARTH_RADIUS_KM,
    earth_centred_km,
    great_circle_km,
)
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import materialize

_AXES = ("x", "y", "z")
# Cell width shrinks by this factor at each grid level.
_SUBDIVISION_FACTOR = 4
_MAX_LEVELS = 10
_PLACES_PER_CELL = 128
# Floating-point tolerance, so boundary cases are always decided by great-circle distance.
_TOLERANCE_KM = 1e-6


class PlaceGrid:
    """A hierarchical Earth-centred 3D grid over a materialized table of distinct ``place`` values.

    Cells are subdivided until none is over capacity, and places are compared pairwise only at the
    finest level. Dense clusters add grid levels instead of requiring an all-pairs comparison.
    """

    def __init__(
        self, places: DataFrame, radius_km: float, cell_capacity: int = _PLACES_PER_CELL
    ):
        self._stored = places
        self._points = places.withColumns(
            dict(zip(_AXES, earth_centred_km(F.col("place"))))
        )
        self._radius_km = radius_km
        self._widths = self._cell_widths(cell_capacity)

    def totals_within(self, *value_cols: str) -> DataFrame:
        """Sum ``value_cols`` over all places within the radius of each place, including itself."""
        chord = (
            2
            * EARTH_RADIUS_KM
            * math.sin(min(self._radius_km / EARTH_RADIUS_KM, math.pi) / 2)
        )
        sum_exprs = [F.sum(column).alias(column) for column in value_cols]
        probes_df = _probe_cells(self._points, self._radius_km, self._widths[0])
        contained_dfs = []
        for parent_width, width in zip(self._widths, self._widths[1:]):
            cells_df = self._points.groupBy(
                _grid_cell(parent_width), _grid_cell(width).alias("inner")
            ).agg(*sum_exprs)
            joined_df = lookup_join(
                probes_df, cells_df, ["cell"], sized_like=self._stored
            )
            centre_km = _distance_to_centre(F.col("inner"), width)
            cell_radius = width * math.sqrt(3) / 2 + _TOLERANCE_KM
            contained_dfs.append(
                joined_df.filter(centre_km + cell_radius < chord).select(
                    "place", *value_cols
                )
            )
            boundary_df = joined_df.filter(
                (centre_km + cell_radius >= chord) & (centre_km - cell_radius <= chord)
            )
            probes_df = boundary_df.select(
                "place", *_AXES, F.col("inner").alias("cell")
            )
        pairs_df = self._pairs(
            probes_df, self._widths[-1], self._radius_km, *value_cols
        )
        return (
            union_by_name([*contained_dfs, pairs_df.select("place", *value_cols)])
            .groupBy("place")
            .agg(*sum_exprs)
        )

    def nearest(self) -> DataFrame:
        """Return each place's distance to its nearest neighbour as ``nearest_km``.

        There is no distance limit, and a table with a single place yields no rows. The search
        radius expands only for unmatched places. These are far apart, so few probe the same cell.
        """
        matched_dfs = []
        unmatched_df = self._points
        radius = self._widths[-1] / 2
        while True:
            pairs_df = self._pairs(
                _probe_cells(unmatched_df, radius, 2 * radius), 2 * radius, radius
            )
            neighbour_km = F.when(F.col("place") != F.col("other"), F.col("km"))
            nearest_df = pairs_df.groupBy("place", *_AXES).agg(
                F.min(neighbour_km).alias("nearest_km")
            )
            nearest_df = materialize(nearest_df, "nearest")
            matched_dfs.append(
                nearest_df.filter(F.isnotnull("nearest_km")).select(
                    "place", "nearest_km"
                )
            )
            unmatched_df = nearest_df.filter(F.isnull("nearest_km"))
            if radius > math.pi * EARTH_RADIUS_KM or unmatched_df.isEmpty():
                return union_by_name(matched_dfs)
            radius *= 2 * _SUBDIVISION_FACTOR

    def _pairs(
        self, probes_df: DataFrame, width: float, radius: float, *value_cols: str
    ) -> DataFrame:
        candidates_df = self._points.select(
            _grid_cell(width), F.col("place").alias("other"), *value_cols
        )
        return (
            lookup_join(probes_df, candidates_df, ["cell"], sized_like=self._stored)
            .withColumn("km", great_circle_km(F.col("place"), F.col("other")))
            .filter(F.col("km") <= radius)
        )

    def _cell_widths(self, cell_capacity: int) -> list[float]:
        """Return cell widths from twice the radius down to the first with no cell over capacity."""
        widths = [
            2 * self._radius_km / _SUBDIVISION_FACTOR**level
            for level in range(_MAX_LEVELS)
        ]
        cells_df = self._points.select(
            F.posexplode(F.array([_grid_cell(width) for width in widths]))
        )
        overfull_df = (
            cells_df.groupBy("pos", "col")
            .count()
            .filter(F.col("count") > cell_capacity)
        )
        max_overfull_level = overfull_df.agg(F.max("pos")).first()[0]
        return widths[: 1 if max_overfull_level is None else max_overfull_level + 2]


def _grid_cell(width: float) -> Column:
    return F.struct(
        *[F.floor(F.col(axis) / width).alias(axis) for axis in _AXES]
    ).alias("cell")


def _probe_cells(points_df: DataFrame, radius: float, width: float) -> DataFrame:
    """Explode each point into one row per ``cell`` that its search sphere may intersect."""
    padded_radius = radius + _TOLERANCE_KM
    for axis in _AXES:
        low, high = (
            F.floor((F.col(axis) + offset) / width)
            for offset in (-padded_radius, padded_radius)
        )
        points_df = points_df.withColumn(
            f"cell_{axis}", F.explode(F.sequence(low, high))
        )
    cell = F.struct(*[F.col(f"cell_{axis}").alias(axis) for axis in _AXES])
    return points_df.select("place", *_AXES, cell.alias("cell"))


def _distance_to_centre(cell: Column, width: float) -> Column:
    return F.sqrt(
        sum((F.col(axis) - (cell[axis] + 0.5) * width) ** 2 for axis in _AXES)
    )
