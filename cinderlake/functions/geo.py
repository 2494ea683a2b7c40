"""Point parsing and exact point-in-polygon tests on fixed-point coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
_POINT = rf"^[\x00-\x20]*POINT \({_NUMBER} {_NUMBER}\)[\x00-\x20]*\z"

# Coordinates are compared as integers in units of 1e-7 degree. Source points and
# vertices carry at most six decimals, so scaling is exact and every cross product
# below is computed without rounding; a point on a shared edge is on it exactly.
COORD_SCALE = 10_000_000


def parse_point(geom: Column) -> tuple[Column, Column]:
    """Longitude and latitude of 'POINT (lon lat)' text; both NULL for any other form."""
    return tuple(F.regexp_extract(geom, _POINT, i).try_cast("double") for i in (1, 2))


def to_fixed(degrees: Column) -> Column:
    """Degrees as an integer count of 1e-7 degree; NULL beyond what a long can hold."""
    return F.round(degrees * F.lit(COORD_SCALE)).try_cast("long")


def fixed_ring(ring: Column) -> Column:
    """Ring of {lon, lat} doubles as a closed ring of {x, y} fixed-point longs."""
    pts = F.transform(ring, lambda p: F.struct(to_fixed(p["lon"]).alias("x"), to_fixed(p["lat"]).alias("y")))
    first = F.get(pts, 0)
    last = F.get(pts, F.size(pts) - 1)
    return F.when((first["x"] == last["x"]) & (first["y"] == last["y"]), pts).otherwise(
        F.concat(pts, F.array(first)))


def ring_edges(ring: Column) -> Column:
    """The edges {ax, ay, bx, by} of a closed ring."""
    n = F.size(ring)
    return F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))


def edges_hold(edges: Column, px: Column, py: Column) -> Column:
    """True when fixed point (px, py) lies inside or on the boundary that the edges form.

    Boundary: the point is collinear with an edge and within its box. Interior: a
    ray towards +x crosses an odd number of edges, each edge counted half-open in y
    so a vertex on the ray is counted once. Edges that neither reach the height of the
    point nor anything to its right can be left out.
    """
    def on_edge(e):
        cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
        return ((cross == 0) & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
                & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])))

    def crosses(e):
        ahead, along = (px - e["ax"]) * (e["by"] - e["ay"]), (py - e["ay"]) * (e["bx"] - e["ax"])
        return ((e["ay"] > py) != (e["by"] > py)) & F.when(e["by"] > e["ay"], ahead < along).otherwise(ahead > along)

    return F.exists(edges, on_edge) | (F.size(F.filter(edges, crosses)) % 2 == 1)


def ring_holds(ring: Column, px: Column, py: Column) -> Column:
    """True when fixed point (px, py) lies inside a closed ring or on its boundary."""
    return edges_hold(ring_edges(ring), px, py)
