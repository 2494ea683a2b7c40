"""Reports on places, crews under load and risk, against plain Python over the collected cleaned rows."""

import math
import os
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cinderlake.functions.text import control_trim, normalize_address
from cinderlake.operators.cleaning import clean_inspections, inspection_fields
from cinderlake.plans import census, districts, fires, inspections, models, planning, premises
from cinderlake.plans.catalog import FireData


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param} tables")


@pytest.fixture(scope="module")
def latest(spark, folder):
    return fires.latest_fire_incidents(spark, folder).collect()


def by_key(report, width):
    rows = [tuple(r) for r in report.collect()]
    found = {row[:width]: row[width:] for row in rows}
    assert len(found) == len(rows)
    return found


def same(found, expected):
    assert found.keys() == expected.keys() and expected
    for key, values in expected.items():
        known = [i for i, value in enumerate(values) if value is not None]
        assert [i for i, value in enumerate(found[key]) if value is not None] == known, key
        assert [found[key][i] for i in known] == pytest.approx([values[i] for i in known], rel=1e-9, abs=1e-9), key


def test_response_time_under_load(spark, folder, latest):
    lasting = defaultdict(list)
    for r in latest:
        if r.incident_datetime and r.incident_close_time and r.incident_close_time > r.incident_datetime:
            lasting[r.borough].append(r)
    seconds = defaultdict(list)
    for borough, rows in lasting.items():
        for r in rows:
            others = sum(o.incident_datetime <= r.incident_datetime < o.incident_close_time for o in rows) - 1
            seconds[borough, others].append(r.response_time_seconds)
    same(by_key(planning.response_time_under_load(spark, folder), 2),
         {key: (len(v), statistics.mean(v), statistics.median(v)) for key, v in seconds.items()})


def test_fire_service_by_income_group(spark, folder, latest):
    years = defaultdict(list)
    for r in census.combine_census(spark, folder).where("mean_income > 0").collect():
        years[r.year].append((r.mean_income, r.zipcode, r.tot_pop))
    inspected = Counter((r.year, r.zipcode) for r in inspections.clean_inspections(spark, folder).collect())
    seconds = defaultdict(list)
    for r in latest:
        if r.incident_datetime:
            seconds[r.incident_datetime.year, r.zipcode].append(r.response_time_seconds)
    expected = {}
    for year, zips in years.items():
        zips.sort()
        size, more = divmod(len(zips), 5)
        for group in range(5):
            start = group * size + min(group, more)
            members = zips[start:start + size + (group < more)]
            if members:
                known = [people for *_, people in members if people is not None]
                times = [s for _, z, _ in members for s in seconds[year, z]]
                residents = sum(known) if known else None
                expected[year, group + 1] = (
                    len(members), residents, len(times), sum(inspected[year, z] for _, z, _ in members),
                    len(times) * 1000 / residents if residents else None, statistics.median(times) if times else None)
    same(by_key(districts.fire_service_by_income_group(spark, folder), 2), expected)


def test_fires_and_inspections_by_street(spark, folder, latest):
    starts, accounts, last = defaultdict(list), defaultdict(set), {}
    for r in latest:
        for street in set(r.alarm_location.split(" & ")) - {""} if r.zipcode else ():
            starts[r.zipcode, street].append(r.incident_datetime and r.incident_datetime.date())
    raw = FireData(spark, folder).raw.inspection_raw.where("NOT startswith(alpha, 'alpha')")
    rows = raw.select("acct_id", control_trim(F.col("postcode")), normalize_address(F.substring_index("premise_address", ",", 1))).collect()
    place = {}
    for account, postcode, address in rows:
        words = (address or "").split(" ")
        street = " ".join(words[1:] if words[0][:1].isdigit() else words)
        if postcode and len(postcode) == 5 and postcode.isdigit() and street:
            accounts[postcode, street].add(account)
            place[account, postcode, address] = postcode, street
    dated = raw.select("*", normalize_address(F.substring_index("premise_address", ",", 1)).alias("address"))
    kept, (insp_date, *_) = inspection_fields()
    for account, postcode, address, day in dated.where(kept).select("acct_id", control_trim(F.col("postcode")), "address", insp_date).collect():
        if key := place.get((account, postcode, address)):
            last[key] = max(last.get(key, day), day)
    expected = {key: (len(starts[key]), len(accounts[key]), last.get(key),
                      sum(key not in last or (day is not None and day > last[key]) for day in starts[key]))
                for key in {*starts, *accounts}}
    assert by_key(districts.fires_and_inspections_by_street(spark, folder), 2) == expected and last


def test_streets_of_odd_addresses(spark):
    given = {"12 Main Street, Floor 2": "MAIN ST", "12": "", "5th  Avenue": "AVE", "Broadway": "BROADWAY", " 12-14 West 3 St": "WEST 3 ST",
             ",x": "", None: None}
    rows = spark.createDataFrame([(a,) for a in given], "a string")
    assert {r.a: r.street for r in rows.select("a", districts.premise_street(F.col("a")).alias("street")).collect()} == given


def test_fire_hot_spots(spark, folder, latest):
    people = {r.zipcode: r.population for r in census.combine_decennial(spark, folder).collect() if (r.population or 0) > 0}
    corners = defaultdict(set)
    for r in FireData(spark, folder).raw.zip_areas.collect():
        if r.zipcode in people:
            corners[r.zipcode] |= {(p.lon, p.lat) for p in r.ring}
    counts = Counter(r.zipcode for r in latest if r.incident_datetime and 2011 <= r.incident_datetime.year <= 2020)
    rates = {z: counts[z] * 1000 / people[z] for z in corners}
    n, mean, deviation = len(rates), statistics.mean(rates.values()), statistics.pstdev(rates.values())
    expected = {}
    for z in corners:
        near = [o for o in corners if o != z and corners[o] & corners[z]]
        k, total = len(near) + 1, rates[z] + sum(rates[o] for o in near)
        score = (total - k * mean) / (deviation * math.sqrt((n * k - k * k) / (n - 1))) if k < n and deviation else None
        expected[z,] = counts[z], rates[z], len(near), score
    same(by_key(districts.fire_hot_spots(spark, folder), 1), expected)


@pytest.mark.parametrize("reach", [150, 600])
def test_hydrant_gaps(spark, folder, reach):
    squares = defaultdict(list)
    for r in premises.nearest_hydrant_by_premise(spark, folder).collect():
        if r.distance_m is None or r.distance_m > reach:
            squares[tuple(math.floor(round(v * 1e6) / 2000) for v in (r.latitude, r.longitude))].append(r.distance_m)
    expected, left = {}, set(squares)
    while left:
        first = min(left)
        gap, edge = {first}, [first]
        left.remove(first)
        while edge:
            row, column = edge.pop()
            for square in {(row + 1, column), (row - 1, column), (row, column + 1), (row, column - 1)} & left:
                left.remove(square)
                gap.add(square)
                edge.append(square)
        distances = [d for square in gap for d in squares[square]]
        expected[first] = len(gap), len(distances), max((d for d in distances if d is not None), default=None)
    found = by_key(premises.hydrant_gaps(spark, folder, reach), 2)
    same(found, expected)


def test_inspection_failure_risk(spark, folder, scratch):
    rows = models.inspection_failure_risk(spark, folder, f"{scratch}/model").collect()
    kept = clean_inspections(FireData(spark, folder).raw.inspection_raw)
    assert Counter((r.insp_date, r.failed) for r in rows) == Counter((r.insp_date, r.status.startswith("NOT")) for r in kept.collect())
    assert all(0 <= r.failure_probability <= 1 and r.split == ("test" if r.insp_date.year >= 2019 else "train") for r in rows)
    trained = [r.failed for r in rows if r.split == "train"]
    share = sum(trained) / len(trained)
    tested = [r for r in rows if r.split == "test"]
    error, plain = (statistics.mean((guess(r) - r.failed) ** 2 for r in tested) for guess in (lambda r: r.failure_probability, lambda r: share))
    assert error <= max(0.01, 1.05 * plain)
    assert len(PipelineModel.load(f"{scratch}/model").stages) == 2


def test_failure_risk_with_little_to_learn_from(spark, small_dir, tmp_path):
    raw = FireData(spark, small_dir).raw
    raw.fire_dispatch.write.parquet(f"{tmp_path}/fire_dispatch.parquet")
    raw.inspection_raw.where("NOT startswith(trim(last_insp_stat), 'NOT')").write.parquet(f"{tmp_path}/inspection_raw.parquet")
    for learn_before, chance in (("2019-01-01", 0.0), ("1990-01-01", 0.5)):
        found = models.inspection_failure_risk(spark, str(tmp_path), learn_before=learn_before)
        assert {r.failure_probability for r in found.collect()} == {chance}
