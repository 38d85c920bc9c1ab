"""tripflow: trip-record ETL and demand forecasting on Apache Spark.

The package reads raw taxi-trip lines from a message topic or object storage,
types and derives them with built-in Spark expressions, delivers good trips to
an output topic, a partitioned warehouse table, a daily search index and a CSV
archive, and fits least-squares trends of hourly trip volume.

Layout:

- ``tripflow.functions``: column expressions (parsing, arithmetic, rendering).
- ``tripflow.operators``: ``DataFrame -> DataFrame`` transforms shared by batch
  and streaming jobs.
- ``tripflow.sources`` / ``tripflow.sinks``: readers and writers.
- ``tripflow.streaming``: Structured Streaming jobs.
- ``tripflow.plans``: runnable jobs that take a session and a data folder.
"""

__version__ = "0.1.0"
