"""Distance from each point to the nearest of many others on a sphere, however far away it is.

Points are placed in space and grouped in cubes. The search goes down a hierarchy of cubes, from the whole
sphere to the smallest, and keeps for each cube of points only those cubes of the others that can hold a
nearest one. So far-off points cost no more than near ones, no point meets all others, and only the last
step looks at single points. The denser the others lie, the smaller the last cubes, so each point meets
about as many of them however many there are. The points' own cubes stay larger: fewer of them need a list
of the others nearby, and those lists are most of what is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")
#: Cube edges are powers of two in metres: from half the sphere down to 2,048 m, an eighth at each step.
STEP_BITS, SMALLEST_BITS, STEPS = 3, 11, 4
#: Where more of the others than this share a cube, all cubes are halved again, down to a millimetre.
MOST_IN_CUBE, FINEST_BITS = 32, -10
#: The points' cubes are halved so many times less than those of the others.
OWN_LARGER_BITS = 2


def in_space(lon: str, lat: str, radius: float) -> Column:
    """x, y and z in metres from the centre of the sphere."""
    across = F.cos(F.radians(lat)) * radius
    return F.struct((across * F.cos(F.radians(lon))).alias("x"), (across * F.sin(F.radians(lon))).alias("y"),
                    (F.sin(F.radians(lat)) * radius).alias("z"))


def cube_of(point: str, bits: int) -> Column:
    return F.struct(*[F.floor(F.col(f"{point}.{a}") / 2**bits).alias(a) for a in AXES])


def boxes(points: DataFrame, bits: int, side: str) -> DataFrame:
    """One row per cube that holds points, with the box around them."""
    bounds = [f(f"at.{a}").alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    return points.groupBy(cube_of("at", bits).alias(f"{side}_cube")).agg(*bounds).select(
        f"{side}_cube", F.struct(*[f"{name}_{a}" for a in AXES for name in ("low", "high")]).alias(f"{side}_box"))


def box_distances() -> tuple[Column, Column]:
    """Squares of the least and the greatest distance between points of the two boxes."""
    least, most = F.lit(0.0), F.lit(0.0)
    for a in AXES:
        low, high = (F.col(f"other_box.low_{a}") - F.col(f"own_box.high_{a}"), F.col(f"other_box.high_{a}") - F.col(f"own_box.low_{a}"))
        gap, reach = F.greatest(low, -high, F.lit(0.0)), F.greatest(high, -low)
        least, most = least + gap * gap, most + reach * reach
    return least, most


def crowded_bits(others: DataFrame, bits: int = SMALLEST_BITS) -> int:
    """The largest cubes, from ``bits`` down, that hold at most ``MOST_IN_CUBE`` of the others each."""
    while bits > FINEST_BITS:
        fullest = others.groupBy(cube_of("at", bits)).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= MOST_IN_CUBE:
            break
        bits -= 1
    return bits


def keep_nearest(pairs: DataFrame) -> DataFrame:
    """Of the pairs of cubes, those that can hold a nearest point, with the bound that any nearer one must keep.

    The bound of the larger cubes they come from already drops most pairs, before they are shuffled.
    """
    least, most = box_distances()
    near = "least <= bound * (1 + 1e-9)"
    bound = F.min("most").over(Window.partitionBy("own_cube"))
    return (pairs.select("own_cube", "own_box", "other_cube", "bound", least.alias("least"), most.alias("most"))
            .filter(near).withColumn("bound", bound).filter(near).drop("least", "most"))


def split_cubes(pairs: DataFrame, points: DataFrame, bits: int, side: str, steps: int = 1) -> DataFrame:
    """The pairs with the cubes of one side split into those of edge ``2**bits``, halved ``steps`` times."""
    parent = F.struct(*[F.shiftright(f"{side}_cube.{a}", steps).alias(a) for a in AXES])
    return pairs.withColumnRenamed(f"{side}_cube", "parent").drop(f"{side}_box").join(
        boxes(points, bits, side).withColumn("parent", parent), "parent").drop("parent")


def nearest_distance(points: DataFrame, others: DataFrame, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """lon, lat and distance_m, the great-circle distance to the nearest of ``others``, for each distinct point.

    Both tables need lon and lat in degrees; points that lack one are left out. Without others the result is empty.
    """
    own = points.select("lon", "lat").filter("lon IS NOT NULL AND lat IS NOT NULL").distinct().select("lon", "lat", in_space("lon", "lat", radius).alias("at"))
    others = others.select("lon", "lat").distinct().select(in_space("lon", "lat", radius).alias("at"))
    corner = F.array(F.lit(-1), F.lit(0)).cast("array<long>")
    pairs = boxes(own, SMALLEST_BITS, "own").withColumn("bound", F.lit(math.inf))
    for a in AXES:  # the sphere's eight largest cubes
        pairs = pairs.withColumn(a, F.explode(corner))
    pairs = pairs.select("own_cube", "own_box", "bound", F.struct(*AXES).alias("other_cube"))
    for step in reversed(range(STEPS)):
        pairs = keep_nearest(split_cubes(pairs, others, SMALLEST_BITS + step * STEP_BITS, "other", STEP_BITS))
    smallest = crowded_bits(others)
    own_bits = min(SMALLEST_BITS, smallest + OWN_LARGER_BITS)
    for bits in range(SMALLEST_BITS - 1, smallest - 1, -1):
        if bits >= own_bits:
            pairs = split_cubes(pairs, own, bits, "own")
        pairs = keep_nearest(split_cubes(pairs, others, bits, "other"))
    cubes = others.groupBy(cube_of("at", smallest).alias("other_cube")).agg(F.collect_list("at").alias("held"))
    near = (pairs.join(cubes, "other_cube").select("own_cube.*", "held")
            .groupBy(*AXES).agg(F.flatten(F.collect_list("held")).alias("near")))
    placed = own.select("lon", "lat", cube_of("at", own_bits).alias("own_cube")).select("lon", "lat", "own_cube.*")
    met = (placed.join(near, [*AXES]).withColumn("at", in_space("lon", "lat", radius))
           .select(*AXES, "lon", "lat", "at", F.explode("near").alias("other")))
    chord = F.min(sum((F.col(f"at.{a}") - F.col(f"other.{a}")) ** 2 for a in AXES))
    return met.groupBy(*AXES, "lon", "lat").agg(chord.alias("chord")).select(
        "lon", "lat", (2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt("chord") / (2 * radius)))).alias("distance_m"))
