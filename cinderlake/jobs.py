"""Batch job: build and store every cleaned table from a folder of raw tables.

    python -m cinderlake.jobs --data /raw --out /warehouse [--export-csv [--single-file]] [--managed]

Writes ``fire_incident``, ``weather``, ``census``, ``decennial`` and ``hydrants`` as
Parquet tables that replace earlier output, the yearly census extracts as one folder
per year, and ``inspection`` as loads keyed by a load id, so rerunning after a stop
leaves the same tables, never partial or doubled ones. ``--export-csv`` also writes
the fire table as headerless comma-separated text, with ``--single-file`` in one file, and ``--managed`` loads
inspections and hydrants into managed catalog tables as well. With ``--text`` instead of
``--data`` it builds the fire and weather tables from raw text files and prints what became
of each file's lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cinderlake.plans.catalog import FireData
from cinderlake.plans.text_tables import build_from_lines
from cinderlake.sources.sinks import append_load, append_managed, write_by_year, write_delimited, write_table
from cinderlake.sources.text import read_source_lines


def build_tables(spark: SparkSession, data_dir: str, out_dir: str, load_id: str = "initial",
                 export_csv: bool = False, managed: bool = False,
                 single_file: bool = False) -> dict[str, str]:
    """Write the cleaned tables of ``data_dir`` under ``out_dir``; returns table -> path."""
    out = out_dir.rstrip("/")
    data = FireData(spark, data_dir)
    paths = {name: f"{out}/{name}" for name in (
        "fire_incident", "weather", "census", "decennial", "hydrants", "inspection",
        "mean_income", "median_income", "age_sex")}
    write_table(data.fires, paths["fire_incident"])
    write_table(data.weather, paths["weather"])
    write_table(data.census, paths["census"])
    write_table(data.decennial, paths["decennial"])
    write_table(data.hydrants.select("borough", "zipcode"), paths["hydrants"])
    write_by_year(data.mean_income, paths["mean_income"])
    write_by_year(data.median_income, paths["median_income"])
    write_by_year(data.age_sex, paths["age_sex"])
    append_load(data.inspections, paths["inspection"], load_id)
    if export_csv:
        paths["fire_incident_csv"] = f"{out}/fire_incident_csv"
        write_delimited(spark.read.parquet(paths["fire_incident"]), paths["fire_incident_csv"], ",",
                        single_file=single_file)
    if managed:
        append_managed(data.inspections, "inspection", load_id)
        append_managed(data.hydrants.select("borough", "zipcode"), "hydrants", load_id)
    return paths


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of raw Parquet tables")
    source.add_argument("--text", help="folder of raw text files: dispatch*.csv and weather*.txt")
    parser.add_argument("--out", required=True, help="folder for the cleaned tables")
    parser.add_argument("--load-id", default="initial", help="id of this inspection load")
    parser.add_argument("--export-csv", action="store_true")
    parser.add_argument("--single-file", action="store_true", help="merge the export into one file")
    parser.add_argument("--managed", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cinderlake-build-tables").getOrCreate()
    if args.text:
        build_from_lines(read_source_lines(spark, args.text), args.out.rstrip("/")).show(truncate=False)
        return
    for name, path in build_tables(spark, args.data, args.out, args.load_id, args.export_csv,
                                   args.managed, args.single_file).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
