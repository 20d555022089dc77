"""ridelake: GPS workout analytics on Apache Spark.

Loads GPX recordings (from a drop folder or from exported mail), stores
validated workouts and track points as Parquet tables, and computes workout
summaries, moving statistics, place names, route matches and path crossings
with DataFrames, Spark SQL and Structured Streaming.

Layout:

- ``functions``: column expressions (geodesic distance, fences, time, text).
- ``sources``: declared schemas and readers for the stored tables and inputs.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: named jobs over a table folder, ``fn(spark, data_dir)``.
- ``streaming``: incremental versions of the ingest and summary jobs.
"""

__version__ = "0.1.0"
