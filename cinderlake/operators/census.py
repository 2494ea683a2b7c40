"""Census assembly: yearly income and age-sex extracts, the yearly census table and
the 2020 decennial table.

Census inputs arrive as lines already split into ``fields``, tagged with the name of
the file they came from. The year comes only from the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.census import (AGE_SEX_MARKERS, MEAN_INCOME_MARKERS, MEDIAN_INCOME_MARKERS,
                                         MEDIAN_TOP_CODE, census_number, integer_cell, share_cell,
                                         share_to_count, zip_from_label)
from cinderlake.functions.places import zip_to_borough

HEADER_TOKENS = ("GEO_ID", "Geography")
FIRST_YEAR, LAST_YEAR = 2011, 2020
# Last year of the older layouts (percentages for age bands, other income positions).
OLD_LAYOUT_LAST_YEAR = 2016
AGE_BANDS = 18

MEAN_COLUMNS = ("mean_income", "mean_income_white", "mean_income_black", "mean_income_asian")
MEDIAN_COLUMNS = ("median_income", "median_income_white", "median_income_black", "median_income_asian")
# Field positions of overall, White, Black and Asian values: (up to 2016, from 2017).
MEAN_POSITIONS = ((4, 64, 68, 76), (114, 152, 154, 158))
MEDIAN_POSITIONS = ((4, 8, 12, 20), (162, 164, 166, 170))
# Minimum field counts: (up to 2016, from 2017).
MEAN_MIN_FIELDS = (110, 159)
MEDIAN_MIN_FIELDS = (110, 171)
AGE_SEX_MIN_FIELDS = 218
DECENNIAL_MIN_FIELDS = 3
POPULATION_FILE, HOUSING_FILE = "Population2020.txt", "Housing2020.txt"


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def yearly_lines(census_files: DataFrame, prefix: str, first: int = FIRST_YEAR,
                 last: int = LAST_YEAR) -> DataFrame:
    """Data lines of ``<prefix><year>.txt`` files with ``year`` and ``zipcode``.

    Header lines and labels without a ZIP token are skipped.
    """
    year = F.regexp_extract("file_name", f"^{prefix}([0-9]{{4}})\\.txt$", 1).try_cast("int")
    return (census_files
            .withColumn("year", year)
            .filter(F.col("year").between(first, last))
            .filter(~F.coalesce(_field(0).isin(*HEADER_TOKENS), F.lit(False)))
            .withColumn("zipcode", zip_from_label(_field(1)))
            .filter(F.col("zipcode").isNotNull()))


def _by_layout(year: Column, old: Column, new: Column) -> Column:
    return F.when(year <= OLD_LAYOUT_LAST_YEAR, old).otherwise(new)


def _income_values(names, positions, min_fields, markers, top_code=None) -> tuple[Column, list[Column]]:
    """Whether a line is wide enough for its year's layout, and its income values."""
    year = F.col("year")
    wide_enough = F.size("fields") >= _by_layout(year, F.lit(min_fields[0]), F.lit(min_fields[1]))
    return wide_enough, [
        census_number(_by_layout(year, _field(old), _field(new)), markers, top_code).alias(name)
        for name, old, new in zip(names, *positions)
    ]


def _mean_values() -> tuple[Column, list[Column]]:
    return _income_values(MEAN_COLUMNS, MEAN_POSITIONS, MEAN_MIN_FIELDS, MEAN_INCOME_MARKERS)


def _median_values() -> tuple[Column, list[Column]]:
    return _income_values(MEDIAN_COLUMNS, MEDIAN_POSITIONS, MEDIAN_MIN_FIELDS, MEDIAN_INCOME_MARKERS, MEDIAN_TOP_CODE)


def clean_mean_income(census_files: DataFrame) -> DataFrame:
    """Yearly mean household income per ZIP: overall, White, Black and Asian."""
    wide_enough, values = _mean_values()
    return yearly_lines(census_files, "MeanIncome").filter(wide_enough).select("year", "zipcode", *values)


def clean_median_income(census_files: DataFrame) -> DataFrame:
    """Yearly median household income per ZIP: overall, White, Black and Asian."""
    wide_enough, values = _median_values()
    return yearly_lines(census_files, "MedianIncome").filter(wide_enough).select("year", "zipcode", *values)


def clean_age_sex(census_files: DataFrame) -> DataFrame:
    """Yearly population totals and 18 age bands by sex per ZIP.

    Totals are whole numbers or NULL. Up to 2016 band cells are percentages of the
    matching total and become head counts, floor(share x total / 100), computed
    exactly in decimal; from 2017 they are head counts already. Band markers '**'
    and '-' count as 0 people, whatever the total.
    """
    lines = yearly_lines(census_files, "AgeGender").filter(F.size("fields") >= AGE_SEX_MIN_FIELDS)
    totals = [integer_cell(_field(i)) for i in (2, 4, 6)]
    with_totals = lines.select("year", "zipcode", "fields",
                               totals[0].alias("tot_pop"), totals[1].alias("male_pop"),
                               totals[2].alias("female_pop"))
    old = F.col("year") <= OLD_LAYOUT_LAST_YEAR

    def cell(b: Column, offset: int, base: str) -> Column:
        text = F.get(F.col("fields"), b * 6 + offset)
        return (F.when(text.isin(*AGE_SEX_MARKERS), F.lit(0).cast("bigint"))
                .when(old, share_to_count(share_cell(text), F.col(base)))
                .otherwise(integer_cell(text, "bigint")))

    bands = F.transform(F.sequence(F.lit(0), F.lit(AGE_BANDS - 1)), lambda b: F.struct(
        b.alias("band"), cell(b, 8, "tot_pop").alias("total"), cell(b, 10, "male_pop").alias("male"),
        cell(b, 12, "female_pop").alias("female")))
    return with_totals.select("year", "zipcode", "tot_pop", "male_pop", "female_pop", bands.alias("age_bands"))


def combine_census(census_files: DataFrame) -> DataFrame:
    """Yearly census table per ZIP: mean income, median income and population side by side.

    One scan reads all three kinds of file. If a ZIP repeats within a year's file, the line whose
    values, compared in order with NULL lowest, are greatest counts. A ZIP missing from some files
    is kept; missing and NULL values become 0, and the borough comes from the ZIP number.
    """
    lines = yearly_lines(census_files, "(?:MeanIncome|MedianIncome|AgeGender)")
    people = ("tot_pop", "male_pop", "female_pop")
    age_sex = (F.size("fields") >= AGE_SEX_MIN_FIELDS,
               [integer_cell(_field(i)).alias(name) for i, name in zip((2, 4, 6), people)])
    kinds = {"MeanIncome": _mean_values(), "MedianIncome": _median_values(), "AgeGender": age_sex}
    rows = lines.select("year", "zipcode", *[
        F.when(F.col("file_name").startswith(kind) & wide_enough, F.struct(*values)).alias(kind)
        for kind, (wide_enough, values) in kinds.items()])
    found = F.greatest(*[F.col(kind).isNotNull() for kind in kinds])
    best = rows.filter(found).groupBy("year", "zipcode").agg(*[F.max(kind).alias(kind) for kind in kinds])
    doubles = [F.coalesce(F.col(kind)[name], F.lit(0.0)).alias(name)
               for kind, names in (("MeanIncome", MEAN_COLUMNS), ("MedianIncome", MEDIAN_COLUMNS)) for name in names]
    ints = [F.coalesce(F.col("AgeGender")[name], F.lit(0)).cast("int").alias(name) for name in people]
    return best.select("year", "zipcode", zip_to_borough(F.col("zipcode")).alias("borough"), *doubles, *ints)


def combine_decennial(census_files: DataFrame, population_file: str = POPULATION_FILE,
                      housing_file: str = HOUSING_FILE) -> DataFrame:
    """2020 population and housing units per ZIP with its borough, from one scan; a missing side is NULL."""
    lines = (census_files.filter(F.col("file_name").isin(population_file, housing_file))
             .filter(~F.coalesce(_field(0).isin(*HEADER_TOKENS), F.lit(False)))
             .filter(F.size("fields") >= DECENNIAL_MIN_FIELDS)
             .select("file_name", zip_from_label(_field(1)).alias("zipcode"), integer_cell(_field(2)).alias("value"))
             .filter(F.col("zipcode").isNotNull()))
    sides = [F.max(F.when(F.col("file_name") == file, F.col("value"))).alias(name)
             for file, name in ((population_file, "population"), (housing_file, "housing_units"))]
    return lines.groupBy("zipcode").agg(*sides).select(
        "zipcode", zip_to_borough(F.col("zipcode")).alias("borough"), "population", "housing_units")


def describe_lines(lines: DataFrame) -> DataFrame:
    """Per census file that the tables are built from, what became of its lines.

    Each line counts as a header, too short for its file's layout, without a ZIP, or kept.
    """
    name, size = F.col("file_name"), F.size("fields")
    year = F.regexp_extract(name, r"^(?:MeanIncome|MedianIncome|AgeGender)([0-9]{4})\.txt$", 1).try_cast("int")
    yearly = year.between(FIRST_YEAR, LAST_YEAR)
    least = (F.when(yearly & name.startswith("MeanIncome"), _by_layout(year, *map(F.lit, MEAN_MIN_FIELDS)))
             .when(yearly & name.startswith("MedianIncome"), _by_layout(year, *map(F.lit, MEDIAN_MIN_FIELDS)))
             .when(yearly, AGE_SEX_MIN_FIELDS).when(name.isin(POPULATION_FILE, HOUSING_FILE), DECENNIAL_MIN_FIELDS))
    zipcode = zip_from_label(_field(1))
    outcome = (F.when(F.coalesce(_field(0).isin(*HEADER_TOKENS), F.lit(False)), "headers").when(size < F.col("least"), "too_short")
               .when(zipcode.isNull(), "without_zip").otherwise("kept"))
    found = lines.withColumn("least", least).where("least IS NOT NULL").select("file_name", "line_no", zipcode.alias("zipcode"), outcome.alias("outcome"))
    return found.groupBy("file_name").agg(
        F.count("*").alias("lines"), *[F.count_if(F.col("outcome") == o).alias(o) for o in ("headers", "too_short", "without_zip", "kept")],
        F.count_distinct(F.when(F.col("outcome") == "kept", F.col("zipcode"))).alias("zipcodes"),
        F.min(F.when(F.col("outcome").isin("too_short", "without_zip"), F.col("line_no"))).alias("first_bad_line"))


def income_extremes_by_year(mean: DataFrame) -> DataFrame:
    """Per year, the lowest and highest ZIP mean income and the ZIP of each.

    Zeros from suppression markers take part; ties go to the smallest ZIP as text.
    """
    valid = mean.filter(F.col("mean_income").isNotNull())
    return valid.groupBy("year").agg(
        F.min("mean_income").alias("min_mean_income"),
        F.min_by("zipcode", F.struct(F.col("mean_income"), F.col("zipcode"))).alias("min_zipcode"),
        F.max("mean_income").alias("max_mean_income"),
        F.min_by("zipcode", F.struct(-F.col("mean_income"), F.col("zipcode"))).alias("max_zipcode"),
    )
