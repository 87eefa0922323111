"""Batch and streaming analytics for logs, text, orders and social graphs on Apache Spark.

The library is a set of plain functions from DataFrame to DataFrame, grouped by family:

* ``batchwise.functions``  column expressions (tokenizing, line cleaning, record layouts)
* ``batchwise.sources``    readers for Parquet tables, text lines, tagged tables, SequenceFiles
* ``batchwise.sinks``      writers for key/value text, labelled reports, shards, per-region output
* ``batchwise.operators``  the computations: counts, indexes, traffic, pages, orders, friends
* ``batchwise.plans``      whole jobs that read tables, run operators and write results
* ``batchwise.streaming``  Structured Streaming versions of the incremental jobs

Every operator is written with built-in Spark expressions so Catalyst can prune columns,
push filters into the scan and keep the work inside whole-stage code generation.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
