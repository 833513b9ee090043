"""Spark-native processing of vehicle journeys and their telemetry.

The package turns location timelines into timed trajectories, summarises hourly
weather over each point, shapes the results into five keyed feeds, ingests those
feeds into checkpointed Parquet folders with Structured Streaming, and joins them
into route tables for analysis.

Layout:

* ``functions`` - column expressions (time parsing and rounding, cells, ids).
* ``sources`` - readers with explicit schemas, HTML and JSON flattening.
* ``operators`` - DataFrame to DataFrame building blocks.
* ``plans`` - the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - stream sources, ingest queries and stateful stream operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
