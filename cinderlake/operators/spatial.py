"""Spatial join of points to ZIP areas.

Each area ring is covered with grid cells. A cell that lies wholly inside the ring needs no test at
all; a cell on its edge keeps only those edges that can matter to a point in it. Points equi-join
their own cell -- no nested-loop or cross join -- and take the first area that holds them, which is
the smallest ZIP. Every point row is resolved on its own, so two hydrants at one spot stay two rows
and no regrouping of points is needed. The cell table grows with the boundary data, not with the
points; adaptive execution broadcasts it when its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.geo import COORD_SCALE, edges_hold, fixed_ring, ring_edges, to_fixed

# Grid cell edge in degrees (about 1 km at New York's latitude).
DEFAULT_CELL_DEGREES = 0.01
# A ring wider or higher than this many cells, such as one with a stray vertex, is covered with
# cells so many times as large, so no ring makes more than some thousand cells.
MOST_CELLS, COARSER = 64, 1024


def area_cells(areas: DataFrame, cell: int, least: int, most: int | None) -> DataFrame:
    """One row per grid cell that may hold points of a ring: ``cx, cy, candidates``.

    Covers the rings whose longer side is over ``least`` and up to ``most`` units. ``candidates`` is an
    array of ``{zipcode, edges}`` sorted by ZIP as text; ``edges`` is NULL where the whole cell is inside.
    """
    rings = areas.select("zipcode", fixed_ring(F.col("ring")).alias("ring"))
    boxed = rings.select("zipcode", ring_edges(F.col("ring")).alias("edges"), *[
        f(F.transform("ring", lambda p: p[axis])).alias(f"{axis}{end}") for axis in "xy" for end, f in ((0, F.array_min), (1, F.array_max))])
    side = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    chosen = boxed.filter((side > least) & (F.lit(True) if most is None else side <= most))
    cells = (chosen.withColumn("cx", F.explode(F.sequence(F.floor(F.col("x0") / cell), F.floor(F.col("x1") / cell))))
             .withColumn("cy", F.explode(F.sequence(F.floor(F.col("y0") / cell), F.floor(F.col("y1") / cell)))))
    left, low = F.col("cx") * cell, F.col("cy") * cell
    matters = F.filter("edges", lambda e: (F.greatest(e["ax"], e["bx"]) >= left) & (F.greatest(e["ay"], e["by"]) >= low)
                       & (F.least(e["ay"], e["by"]) < low + cell))
    touched = F.exists("near", lambda e: F.least(e["ax"], e["bx"]) < left + cell)
    kept = cells.select("zipcode", "cx", "cy", matters.alias("near")).withColumn("touched", touched)
    kept = kept.filter(F.col("touched") | edges_hold(F.col("near"), left, low))
    return kept.groupBy("cx", "cy").agg(F.array_sort(F.collect_list(F.struct(
        "zipcode", F.when(F.col("touched"), F.col("near")).alias("edges")))).alias("candidates"))


def first_holding(candidates: str, px: Column, py: Column) -> Column:
    """Smallest ZIP among a cell's candidates whose area holds the point."""
    return F.get(F.filter(candidates, lambda c: c["edges"].isNull() | edges_hold(c["edges"], px, py)), 0)["zipcode"]


def assign_zip(points: DataFrame, areas: DataFrame, lon: str = "lon", lat: str = "lat",
               cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Add ``zipcode`` to each point row inside or on the edge of a ZIP ring.

    Points held by no ring, or with NULL coordinates, are dropped. When rings
    overlap or share an edge the smallest ZIP (as text) wins. Row order of points
    and rings does not affect the result.
    """
    fine = int(round(cell_degrees * COORD_SCALE))
    limit = fine * MOST_CELLS
    found = (points.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
             .withColumn("_px", to_fixed(F.col(lon))).withColumn("_py", to_fixed(F.col(lat))))
    zipcodes = []
    for name, cell, least, most in (("_fine", fine, -1, limit), ("_coarse", fine * COARSER, limit, None)):
        cells = area_cells(areas, cell, least, most).withColumnRenamed("candidates", name)
        found = (found.withColumn("cx", F.floor(F.col("_px") / cell)).withColumn("cy", F.floor(F.col("_py") / cell))
                 .join(cells, ["cx", "cy"], "left").drop("cx", "cy"))
        zipcodes.append(first_holding(name, F.col("_px"), F.col("_py")))
    return found.withColumn("zipcode", F.least(*zipcodes)).filter(F.col("zipcode").isNotNull()).drop("_px", "_py", "_fine", "_coarse")
