"""Great-circle geometry as built-in column expressions (no Python in the plan)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every great-circle distance.
EARTH_RADIUS_M = 6371008.8


def has_point(lat: Column, lng: Column) -> Column:
    """True when both coordinates are present."""
    return lat.isNotNull() & lng.isNotNull()


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle metres between two points in degrees; null if any coordinate is null.

    The inner term is clamped to [0, 1] so rounding never yields NaN at the antipodes;
    nulls are guarded first, because ``least``/``greatest`` skip nulls.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    clamped = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    dist = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamped))
    return F.when(has_point(lat1, lng1) & has_point(lat2, lng2), dist)


def unit_xyz(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """The point on the unit sphere; straight-line (chord) distance grows with arc length."""
    p, l = F.radians(lat), F.radians(lng)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_metres(metres: float) -> float:
    """Chord length on the unit sphere that spans ``metres`` of great-circle arc."""
    theta = min(metres / EARTH_RADIUS_M, math.pi)
    return 2.0 * math.sin(theta / 2.0)


def grid_cell(lat: Column, lng: Column, cell: float) -> Column:
    """A 3-D grid cell of side ``cell`` (unit-sphere chord) holding the point.

    Any two points closer than ``cell`` in chord length lie in neighbouring cells, anywhere
    on the globe, including the poles and across the date line.
    """
    x, y, z = unit_xyz(lat, lng)
    return F.struct(
        F.floor(x / cell).alias("cx"), F.floor(y / cell).alias("cy"), F.floor(z / cell).alias("cz")
    )


def neighbour_cells(lat: Column, lng: Column, cell: float) -> Column:
    """The 27 cells around the point's cell, as an array to explode."""
    x, y, z = unit_xyz(lat, lng)
    cx, cy, cz = F.floor(x / cell), F.floor(y / cell), F.floor(z / cell)
    offs = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    return F.array(
        *[
            F.struct((cx + a).alias("cx"), (cy + b).alias("cy"), (cz + c).alias("cz"))
            for a, b, c in offs
        ]
    )


def fixed10(x: Column) -> Column:
    """A coordinate as fixed-point text with 10 fraction digits, never in exponent form."""
    return F.when(x.isNotNull(), F.format_string("%.10f", x))


def leg_text(from_lat: Column, from_lng: Column, to_lat: Column, to_lng: Column) -> Column:
    """The routing call's ``lat,lng:lat,lng`` leg text; null if a coordinate is missing."""
    return F.when(
        has_point(from_lat, from_lng) & has_point(to_lat, to_lng),
        F.concat(fixed10(from_lat), F.lit(","), fixed10(from_lng), F.lit(":"), fixed10(to_lat), F.lit(","), fixed10(to_lng)),
    )
