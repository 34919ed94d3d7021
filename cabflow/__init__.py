"""cabflow: ride, fare and payment event analytics on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` transforms (``operators``),
column expressions (``functions``), readers and writers with declared schemas
(``sources``), runnable batch jobs (``plans``) and Structured Streaming jobs
(``streaming``).  Everything is expressed with the DataFrame API so Catalyst
can push filters into the Parquet scan, prune columns and pick join
strategies; Python runs inside tasks only for per-key state machines that
SQL cannot express.
"""

__all__ = ["schemas", "session"]
