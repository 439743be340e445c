"""tidemirror: a change-data-capture mirror built on Spark.

Change messages (one JSON document per database transaction) arrive as
Kafka-style records.  The library turns them into typed row changes, folds
them into one current row per key, and publishes the result as SQL tables.
Batch backfills and Structured Streaming jobs share the same DataFrame
operators, so a replay or a restart ends in the same table.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
