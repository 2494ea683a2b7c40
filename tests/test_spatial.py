"""The grid-cell spatial join against a brute-force point-in-polygon test."""

import random

from pyspark.sql import functions as F

from cinderlake.operators.spatial import area_cells, assign_zip
from compare import plan_text


def _square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def _brute(px, py, rings):
    """Smallest ZIP whose ring holds the point (edges included), by exact rational tests."""
    from fractions import Fraction as Q

    best = None
    for zipcode, ring in rings:
        inside = False
        on_edge = False
        pts = [(Q(str(x)), Q(str(y))) for x, y in ring]
        X, Y = Q(str(px)), Q(str(py))
        for (ax, ay), (bx, by) in zip(pts, pts[1:]):
            cross = (bx - ax) * (Y - ay) - (by - ay) * (X - ax)
            if cross == 0 and min(ax, bx) <= X <= max(ax, bx) and min(ay, by) <= Y <= max(ay, by):
                on_edge = True
            if (ay > Y) != (by > Y) and X < ax + (Y - ay) * (bx - ax) / (by - ay):
                inside = not inside
        if (inside or on_edge) and (best is None or zipcode < best):
            best = zipcode
    return best


def _areas(spark, rings):
    return spark.createDataFrame([(z, [{"lon": x, "lat": y} for x, y in r]) for z, r in rings],
                                 "zipcode string, ring array<struct<lon:double,lat:double>>")


def test_edges_vertices_islands_and_gaps(spark):
    # Made-up areas: two squares sharing an edge, a concave L, an island ring of 10001, and a gap.
    rings = [
        ("10002", _square(-74.0, 40.70, -73.98, 40.72)),
        ("10001", _square(-73.98, 40.70, -73.96, 40.72)),
        ("10003", [(-73.96, 40.70), (-73.93, 40.70), (-73.93, 40.71), (-73.95, 40.71), (-73.95, 40.73),
                   (-73.96, 40.73), (-73.96, 40.70)]),
        ("10001", _square(-73.90, 40.80, -73.899, 40.801)),
    ]
    points = [(-73.98, 40.71), (-73.99, 40.71), (-73.97, 40.71), (-73.94, 40.72), (-73.955, 40.725),
              (-73.96, 40.73), (-73.8995, 40.8005), (-73.85, 40.75), (-74.0, 40.70), (-73.98, 40.71)]
    random.seed(3)
    points += [(round(random.uniform(-74.01, -73.89), 6), round(random.uniform(40.69, 40.81), 6)) for _ in range(300)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "id int, lon double, lat double")
    got = {r.id: r.zipcode for r in assign_zip(df, _areas(spark, rings)).collect()}
    want = {i: _brute(x, y, rings) for i, (x, y) in enumerate(points)}
    want = {i: z for i, z in want.items() if z is not None}
    assert got == want
    assert got[0] == "10001" and got[9] == "10001"  # on the shared edge: smallest ZIP, both copies kept


def test_order_of_rows_and_rings_does_not_matter(spark):
    rings = [("10010", _square(-73.99, 40.74, -73.97, 40.76)), ("10011", _square(-73.97, 40.74, -73.95, 40.76))]
    pts = spark.createDataFrame([(i, -73.99 + i * 0.001, 40.75) for i in range(41)], "id int, lon double, lat double")
    a = sorted(map(tuple, assign_zip(pts, _areas(spark, rings)).collect()))
    b = sorted(map(tuple, assign_zip(pts.orderBy(F.desc("id")).repartition(3),
                                     _areas(spark, rings[::-1])).collect()))
    assert a == b and len(a) == 41


def test_plan_is_an_equi_join(spark):
    rings = [("10010", _square(-73.99, 40.74, -73.97, 40.76))]
    pts = spark.createDataFrame([(1, -73.98, 40.75)], "id int, lon double, lat double")
    plan = plan_text(assign_zip(pts, _areas(spark, rings)))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_cells_inside_need_no_edges_and_a_stray_vertex_makes_few_cells(spark):
    square = [(0.0, 0.0), (0.1, 0.0), (0.1, 0.1), (0.0, 0.1), (0.0, 0.0)]
    stray = [(0.02, 0.02), (0.04, 0.02), (170.0, 80.0), (0.02, 0.02)]
    areas = spark.createDataFrame([("2", square), ("1", stray)], "zipcode string, ring array<struct<lon: double, lat: double>>")
    cell = 100_000
    cells = area_cells(areas, cell, -1, 64 * cell).collect()
    inside = [c for row in cells for c in row.candidates if c.edges is None]
    assert len(inside) >= 64 and all(len(c.edges) <= 3 for row in cells for c in row.candidates if c.edges is not None)
    assert area_cells(areas, cell * 1024, 64 * cell, None).count() < 200
    points = spark.createDataFrame([(0.05, 0.05), (0.1, 0.1), (0.03, 0.02), (100.0, 47.05), (0.2, 0.0), (-0.00001, 0.05)], "lon double, lat double")
    found = {(r.lon, r.lat): r.zipcode for r in assign_zip(points, areas).collect()}
    assert found[0.05, 0.05] == "2" and found[0.1, 0.1] == "2" and found[0.03, 0.02] == "1"
    assert (0.2, 0.0) not in found and (-0.00001, 0.05) not in found
