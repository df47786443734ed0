"""ordercast: turn a sharded stream of JSON food orders into an analysable star schema.

The package is a set of DataFrame -> DataFrame functions over Spark:

* ``sources``   reading the record log (batch or stream), CSV/Parquet dimension extracts, JDBC.
* ``functions`` column expressions: payload decoding, JSON encoding, normalisation, portable draws.
* ``operators`` reusable relational building blocks: first-arrival facts, key checks, skew-safe
  ordered scans, identity resolution, model training.
* ``streaming`` the Structured Streaming ingest with watermark and deduplication, idempotent sinks
  and streaming aggregations.
* ``plans``     the named jobs and reports, each a function of ``(spark, root)`` where ``root`` is
  the folder holding the Parquet tables.
"""

__all__ = ["session", "spec"]
