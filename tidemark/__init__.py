"""tidemark: compare HTTP access logs with application logs over time, on Spark.

The library turns rotating log files and message-broker records into stamped
events, counts them in time buckets and aligns the counts into gap-free
request/response series.  Every step is a ``DataFrame -> DataFrame`` (or
``Column -> Column``) function built from native Spark expressions, so batch
jobs and Structured Streaming queries share the same code and Catalyst sees
the whole plan.

Sub-packages:

* ``functions``  -- column expressions: line text, timestamps, payloads.
* ``sources``    -- reading log tables and files, broker records, sinks.
* ``operators``  -- filters, bucket counts, gap fill, layouts, rendering.
* ``plans``      -- end-to-end batch plans: reports, ingest runs.
* ``streaming``  -- continuously maintained counts, archives and reports.
* ``jobs``       -- ready-to-run jobs over a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
