"""Census assembly on small hand-made extracts."""

from cinderlake.functions.census import census_number, share_to_count
from cinderlake.operators.census import combine_census, combine_decennial, income_extremes_by_year

MEAN = "year int, zipcode string, mean_income double, mean_income_white double, mean_income_black double, " \
       "mean_income_asian double"
LINES = "file_name string, line_no long, fields array<string>"


def census_line(file_name, zipcode, values, width):
    """A made-up census line with ``values`` at their positions and '1' elsewhere."""
    fields = ["1"] * width
    fields[1] = f"ZCTA5 {zipcode}"
    for position, value in values.items():
        fields[position] = value
    return file_name, 2, fields


def test_combine_census_keys_are_the_union_and_missing_sides_are_zero(spark):
    lines = spark.createDataFrame([
        census_line("MeanIncome2011.txt", "10001", {4: "50", 64: "1"}, 120),
        census_line("MeanIncome2011.txt", "10001", {4: "40", 64: "9"}, 120),
        census_line("MedianIncome2011.txt", "11201", {4: "30", 8: "x"}, 120),
        census_line("AgeGender2012.txt", "1000A", {2: "10", 4: "4", 6: "6"}, 220),
        census_line("AgeGender2012.txt", "10002", {2: "10"}, 60),
    ], LINES)
    rows = {(r.year, r.zipcode): r for r in combine_census(lines).collect()}
    assert set(rows) == {(2011, "10001"), (2011, "11201"), (2012, "1000A")}
    a = rows[(2011, "10001")]
    assert (a.borough, a.mean_income, a.mean_income_white, a.median_income, a.tot_pop) == ("MANHATTAN", 50.0, 1.0, 0.0, 0)
    b = rows[(2011, "11201")]
    assert (b.borough, b.median_income, b.median_income_white, b.mean_income) == ("BROOKLYN", 30.0, 0.0, 0.0)
    c = rows[(2012, "1000A")]
    assert (c.borough, c.tot_pop, c.female_pop) == (None, 10, 6)


def test_words_and_suffixes_are_no_numbers_and_shares_are_exact(spark):
    cells = spark.createDataFrame([("NaN",), ("Infinity",), ("12d",), ("12.5",), ("N",)], "cell string")
    assert [r[0] for r in cells.select(census_number(cells.cell, ("N",))).collect()] == [None, None, None, 12.5, 0.0]
    shares = spark.createDataFrame([("33.333333", 3), ("50.0", 5)], "share string, people int")
    assert [r[0] for r in shares.select(share_to_count(shares.share, shares.people)).collect()] == [0, 2]


def test_combine_decennial_keeps_missing_side_null(spark):
    lines = spark.createDataFrame([
        ("Population2020.txt", 0, ["GEO_ID", "NAME", "P1"]),
        ("Population2020.txt", 2, ["x", "ZCTA5 10451", "100"]),
        ("Population2020.txt", 3, ["x", "ZCTA5 10451", "120"]),
        ("Population2020.txt", 4, ["x", "ZCTA5", "5"]),
        ("Housing2020.txt", 2, ["x", "ZCTA5 11691", "40"]),
        ("Housing2020.txt", 3, ["x", "ZCTA5 10451", "n/a"]),
        ("Housing2020.txt", 4, ["x"]),
    ], "file_name string, line_no long, fields array<string>")
    got = sorted(map(tuple, combine_decennial(lines).collect()))
    assert got == [("10451", "BRONX", 120, None), ("11691", "QUEENS", None, 40)]


def test_income_extremes_ties_go_to_smallest_zip(spark):
    mean = spark.createDataFrame([(2011, "10003", 0.0, 0.0, 0.0, 0.0), (2011, "10002", 0.0, 0.0, 0.0, 0.0),
                                  (2011, "10009", 90.0, 0.0, 0.0, 0.0), (2011, "10004", 90.0, 0.0, 0.0, 0.0),
                                  (2011, "10001", None, 0.0, 0.0, 0.0)], MEAN)
    (row,) = income_extremes_by_year(mean).collect()
    assert tuple(row) == (2011, 0.0, "10002", 90.0, "10004")


def test_age_bands_markers_are_zero_and_shares_become_counts(spark):
    from cinderlake.operators.census import clean_age_sex

    def line(year, zipcode, tot, male, female, band0):
        fields = ["id", f"ZCTA5 {zipcode}", tot, "x", male, "x", female, "x"] + ["1"] * 212
        fields[8], fields[10], fields[12] = band0
        return (f"AgeGender{year}.txt", 2, fields)

    lines = spark.createDataFrame([
        line(2012, "10001", "200", "100", "-", ("10.5", "**", "-")),   # female total is a marker: NULL
        line(2018, "10002", "200", "100", "100", ("21", "-", "x")),
    ], "file_name string, line_no long, fields array<string>")
    rows = {r.zipcode: r for r in clean_age_sex(lines).collect()}
    old, new = rows["10001"], rows["10002"]
    assert (old.tot_pop, old.male_pop, old.female_pop) == (200, 100, None)
    assert tuple(old.age_bands[0]) == (0, 21, 0, 0)
    assert tuple(old.age_bands[1]) == (1, 2, 1, None)  # 1% of 200, 1% of 100, 1% of NULL
    assert tuple(new.age_bands[0]) == (0, 21, 0, None)
    assert len(new.age_bands) == 18
