"""cinderlake: city fire-safety analytics on Apache Spark.

The package cleans raw fire-dispatch, hourly weather, census, hydrant, ZIP-area and
fire-inspection tables, joins them by hour, ZIP code and borough, and reports how
fires and response times vary with place, time, weather, income, housing, hydrant
coverage and inspections.

Layout:

* ``functions`` -- Column-to-Column expressions (parsing, trimming, bands, boroughs).
* ``sources``   -- readers for raw tables and delimited text, and table writers.
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, spatial join,
  census assembly, grouped summaries, profiling, statistics).
* ``plans``     -- ready-made reports; each takes ``(spark, data_dir)`` and returns a
  lazy DataFrame.
* ``streaming`` -- Structured Streaming versions of the incident and inspection jobs.
"""

__version__ = "0.1.0"
