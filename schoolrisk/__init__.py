"""School dropout-risk analytics on Spark.

The package turns three raw school exports (quality index, socioeconomic index
and regional transition rates) into a labelled table of schools at risk of
high secondary-school dropout, profiles and summarises that table, trains and
applies a gradient-boosted classifier, and scores what-if requests in batch or
as a stream.

Layout:

* ``sources``   typed readers for the raw exports and the CSV hand-off format
* ``functions`` column expressions shared by every job
* ``operators`` DataFrame -> DataFrame building blocks (joins, aggregates,
  profiling, features, metrics, scenarios)
* ``plans``     end-to-end batch jobs (preparation, training, scoring,
  validation, backfill) and the ``(spark, base_dir)`` job catalogue
* ``streaming`` Structured Streaming jobs over the request log and CSV lines
"""

__version__ = "0.1.0"
