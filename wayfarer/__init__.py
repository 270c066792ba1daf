"""wayfarer: origin-to-destination trip analytics on Spark.

The package ingests trip lines from uploaded files or a message topic,
validates and enriches them, stores them, and answers the analytical
questions asked of the stored trips.  Every operator is a function from
DataFrame to DataFrame, so the same code serves batch jobs and Structured
Streaming micro-batches.

Sub-packages:

* ``functions`` -- column expressions (time and WKT parsing, grid cells,
  week starts, seeded jitter, status JSON).
* ``sources``   -- readers and writers for the stored tables, upload text,
  the message topic, CSV bulk loads and external SQL tables.
* ``operators`` -- the DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs that take a SparkSession and a folder of
  tables and return a result DataFrame.
* ``streaming`` -- Structured Streaming versions of ingest and the running
  aggregates.
"""

__version__ = "0.1.0"
