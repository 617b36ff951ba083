"""Input tables of the warehouse, stored as one Parquet folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "cdc_messages"
CUSTOMER_SNAPSHOTS = "customer_snapshots"
PRODUCT_SNAPSHOTS = "product_snapshots"
LOYALTY_LEVELS = "loyalty_levels"
LOOKUP_REPLIES = "lookup_replies"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))
