"""Planning and premises reports against plain Python over the collected cleaned rows."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cinderlake.functions.text import control_trim, normalize_address
from cinderlake.operators import nearest
from cinderlake.operators.nearest import EARTH_RADIUS_M, MOST_IN_CUBE, SMALLEST_BITS, crowded_bits, cube_of, in_space, nearest_distance
from cinderlake.plans import census, fires, inspections, planning, premises
from cinderlake.plans.catalog import FireData
from cinderlake.sources.tables import INSPECTION_COLUMNS


@pytest.fixture(scope="module")
def latest(spark, small_dir):
    return [r for r in fires.latest_fire_incidents(spark, small_dir).collect() if r.incident_datetime]


def same_rows(report, expected):
    assert Counter(map(tuple, report.collect())) == Counter(expected) and expected


def test_peak_engine_demand(spark, small_dir, latest):
    lasting = [r for r in latest if r.incident_close_time and r.incident_close_time > r.incident_datetime]
    best = {}
    for moment in lasting:
        now = moment.incident_datetime
        out = [r.engines_assigned for r in lasting if r.borough == moment.borough and r.incident_datetime <= now < r.incident_close_time]
        key = moment.borough, now.year
        best[key] = min(best.get(key, (0, now, 0)), (-sum(out), now, len(out)))
    same_rows(planning.peak_engine_demand(spark, small_dir), [(*key, -engines, at, n) for key, (engines, at, n) in best.items()])


@pytest.mark.parametrize("pause", [timedelta(days=300), timedelta(days=1500)])
def test_fire_series_by_alarm_box(spark, small_dir, latest, pause):
    boxes = defaultdict(list)
    for r in sorted(latest, key=lambda r: r.incident_datetime):
        series = boxes[r.borough, r.alarm_box_number]
        if not series or r.incident_datetime - series[-1][-1].incident_datetime > pause:
            series.append([])
        series[-1].append(r)
    expected = [(*box, run[0].incident_datetime, run[-1].incident_datetime, len(run),
                 sum(r.incident_class_group == "Structural Fires" for r in run))
                for box, series in boxes.items() for run in series if len(run) >= 2]
    same_rows(planning.fire_series_by_alarm_box(spark, small_dir, pause, least_fires=2), expected)


def test_fires_around_inspections(spark, small_dir, latest):
    groups = defaultdict(lambda: [0, 0, 0])
    for r in inspections.clean_inspections(spark, small_dir).where("zipcode IS NOT NULL").collect():
        gaps = [(f.incident_datetime.date() - r.insp_date).days for f in latest if f.zipcode == r.zipcode]
        for i, n in enumerate((1, sum(-365 <= g <= -1 for g in gaps), sum(1 <= g <= 365 for g in gaps))):
            groups[r.borough, r.status][i] += n
    same_rows(planning.fires_around_inspections(spark, small_dir),
              [(*key, n, before, after, (after - before) / before if before else None) for key, (n, before, after) in groups.items()])


def test_fire_demand_forecast_is_no_worse_than_the_mean(spark, data_root, small_dir):
    for folder in (small_dir, f"{data_root}/sf0.01"):
        counts = Counter((r.borough, r.incident_datetime.date()) for r in
                         fires.latest_fire_incidents(spark, folder).where("incident_datetime IS NOT NULL").collect())
        rows = planning.fire_demand_forecast(spark, folder).collect()
        boroughs = {r.borough for r in rows}
        last, first = (choose(day for borough, day in counts if borough in boroughs) for choose in (max, min))
        assert len(rows) == len({(r.borough, r.day) for r in rows}) == 280 and len(boroughs) == 5
        assert {(r.day - last).days for r in rows} == set(range(-27, 29)) and all(r.predicted_fires >= 0 for r in rows)
        assert all(r.actual_fires == (counts[r.borough, r.day] if r.day <= last else None) for r in rows)
        past = [r for r in rows if r.day <= last]
        split = last - timedelta(days=28)
        mean = {b: sum(n for (borough, day), n in counts.items() if borough == b and day <= split) / ((split - first).days + 1)
                for b in boroughs}
        error, plain = (math.sqrt(sum((r.actual_fires - guess(r)) ** 2 for r in past) / 140)
                        for guess in (lambda r: r.predicted_fires, lambda r: mean[r.borough]))
        assert error <= max(0.5, 1.1 * plain)


def test_inspected_buildings(spark, small_dir, tmp_path):
    # Made-up shared numbers and addresses tie some accounts together, in chains too.
    shared = FireData(spark, small_dir).raw.inspection_raw.withColumns({
        "bin": F.expr("CASE WHEN hash(acct_id) % 3 = 0 THEN concat(' ', pmod(hash(acct_id), 90)) WHEN hash(acct_id) % 3 = 1 THEN '' END"),
        "premise_address": F.expr("CASE WHEN hash(acct_id) % 4 = 0 THEN concat(pmod(hash(acct_id), 70), ' Main  Street') END")})
    shared.write.parquet(f"{tmp_path}/inspection_raw.parquet")
    small_dir = str(tmp_path)
    raw = FireData(spark, small_dir).raw.inspection_raw.where("NOT startswith(alpha, 'alpha')")
    rows = raw.select("acct_id", control_trim(F.col("bin")).alias("bin"), control_trim(F.col("postcode")).alias("postcode"),
                      normalize_address(F.col("premise_address")).alias("address")).collect()
    building = {r.acct_id: r.acct_id for r in rows}

    def root(account):
        while building[account] != account:
            account = building[account]
        return account

    holders = {}
    for r in rows:
        for name in ([r.bin] if r.bin else []) + ([(r.address, r.postcode)] if r.address and r.postcode else []):
            low, high = sorted((root(r.acct_id), root(holders.setdefault(name, r.acct_id))))
            building[high] = low
    expected = Counter(root(account) for account in building)
    found = premises.inspected_buildings(spark, small_dir).collect()
    assert {r.building_id: r.accounts for r in found} == expected and len(found) == len(expected) < len(building)
    assert max(r.last_inspection for r in found if r.last_inspection) == inspections.clean_inspections(
        spark, small_dir).agg(F.max("insp_date")).first()[0]


def test_only_shared_numbers_and_addresses_link_accounts(spark, tmp_path, monkeypatch):
    rows = [(f"{i:02}", str(max(i, 3)), f"{i} ELM ST", "10001") for i in range(20)]
    named = spark.createDataFrame(rows * 2, "acct_id string, bin string, premise_address string, postcode string")
    table = named.select(*[F.col(name) if name in named.columns else F.lit("A").alias(name) for name in INSPECTION_COLUMNS])
    table.write.parquet(f"{tmp_path}/inspection_raw.parquet")
    links, connect = [], premises.connected_components
    monkeypatch.setattr(premises, "connected_components", lambda pairs: links.extend(map(tuple, pairs.collect())) or connect(pairs))
    found = {r.building_id: r.accounts for r in premises.inspected_buildings(spark, str(tmp_path)).collect()}
    assert found == {"00": 4} | {f"{i:02}": 1 for i in range(4, 20)}
    assert {a for link in links for a in link} == {"00", "01", "02", "03"}


def metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = ([math.radians(v) for v in p] for p in (a, b))
    half = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(half)))


def test_nearest_distance_near_far_and_without_others(spark):
    others = [(-74 + i % 30 * 0.004, 40.6 + i // 30 * 0.003) for i in range(900)] + [(179.999, 10.0)]
    points = [(-73.95, 40.65), (-73.9501, 40.65), (-74.3, 40.0), (0.0, 0.0), (-180.0, 10.0), (106.0, -40.6), (0.0, 90.0), (0.0, -90.0), others[7]]
    tables = [spark.createDataFrame(rows, "lon double, lat double") for rows in (points * 2, others)]
    found = {(r.lon, r.lat): r.distance_m for r in nearest_distance(*tables).collect()}
    assert len(found) == len(points)
    for point in points:
        assert found[point] == pytest.approx(min(metres(point, other) for other in others), abs=0.1)
    assert nearest_distance(tables[0], tables[1].limit(0)).count() == 0


def test_nearest_distance_among_crowded_others(spark):
    others = [(-74 + i % 50 * 0.00005, 40.6 + i // 50 * 0.00004) for i in range(2500)]
    points = [(-74 + i * 0.000163, 40.6 + i * i % 17 * 0.00013) for i in range(-3, 20)] + [(-73.5, 41.0)]
    tables = [spark.createDataFrame(rows, "lon double, lat double") for rows in (points, others)]
    placed = tables[1].select(in_space("lon", "lat", EARTH_RADIUS_M).alias("at"))
    bits = crowded_bits(placed)
    assert bits < SMALLEST_BITS and placed.groupBy(cube_of("at", bits)).count().agg(F.max("count")).first()[0] <= MOST_IN_CUBE
    found = {(r.lon, r.lat): r.distance_m for r in nearest_distance(*tables).collect()}
    assert len(found) == len(points)
    for point in points:
        assert found[point] == pytest.approx(min(metres(point, other) for other in others), abs=0.01)


def test_nearest_distance_leaves_out_points_without_coordinates(spark):
    tables = [spark.createDataFrame(rows, "lon double, lat double") for rows in (
        [(0.0, 0.0), (0.0, 0.0), (None, 0.0), (0.0, None), (None, None)], [(0.0, 1.0), (0.0, 1.0), (None, 0.0), (0.0, None)])]
    (found,) = nearest_distance(*tables).collect()
    assert (found.lon, found.lat) == (0.0, 0.0) and found.distance_m == pytest.approx(metres((0.0, 0.0), (0.0, 1.0)))
    assert nearest_distance(tables[0], tables[1].filter("lon IS NULL OR lat IS NULL")).count() == 0


def test_nearest_distance_compares_fewer_cubes_than_points(spark, monkeypatch):
    points = spark.range(10_000).selectExpr("-74 + id % 100 * 0.0024 AS lon", "40.6 + id DIV 100 * 0.0018 AS lat")
    others = spark.range(400).selectExpr("-74 + id % 20 * 0.012 AS lon", "40.6 + id DIV 20 * 0.009 AS lat")
    kept, keep = [], nearest.keep_nearest
    monkeypatch.setattr(nearest, "keep_nearest", lambda pairs: kept.append(keep(pairs)) or kept[-1])
    assert nearest_distance(points, others).count() == 10_000
    assert sum(pairs.count() for pairs in kept) < 10_000


def test_nearest_hydrant_by_premise(spark, small_dir):
    found = premises.nearest_hydrant_by_premise(spark, small_dir)
    assert found.count() == found.select("acct_id", "latitude", "longitude").distinct().count() > 0
    assert found.where("distance_m IS NULL OR distance_m < 0").count() == 0


def test_age_groups_and_fires_by_zip_year(spark, small_dir):
    best, counts = {}, Counter((r.zipcode, r.incident_datetime.year) for r in fires.clean_fire_incidents(spark, small_dir).collect()
                               if r.incident_datetime)
    total = lambda bands: sum(known) if (known := [b.total for b in bands if b.total is not None]) else None
    order = lambda values: [(v is not None, v or 0) for v in values]
    for r in census.clean_age_sex(spark, small_dir).collect():
        values = r.tot_pop, total(r.age_bands[:3]), total(r.age_bands[13:])
        key = r.year, r.zipcode
        best[key] = max(best.get(key, values), values, key=order)
    same_rows(census.age_groups_and_fires_by_zip_year(spark, small_dir), [
        (*key, people, young, old, (young + old) / people if people and None not in (young, old) else None, counts[key[1], key[0]])
        for key, (people, young, old) in best.items()])
