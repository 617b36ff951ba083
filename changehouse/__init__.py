"""A Spark-native change-data warehouse.

Database change events (JSON envelopes from a change-capture connector, landed one
object per message) are parsed with declared schemas, flattened into typed
before/after silver rows, folded into type-2 slowly changing dimensions with dense
surrogate keys and soft deletes, and served as reports, gold aggregates and SQL views.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs as a daily batch, a backfill or a stream.
"""

__version__ = "0.1.0"
