"""The warehouse layout: where silver, dimensions, calendar, codes and gold live.

Silver tables are Parquet folders partitioned by landing day ``dt``; dimensions are
bucketed tables and the others versioned ones (see ``changehouse.sources.store``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changehouse.operators import history as H
from changehouse.session import new_run_dir
from changehouse.sources.store import BucketedTable, VersionedTable
from changehouse.specs import Entity


class DimensionTable(BucketedTable):
    """A type-2 dimension: state per key in buckets, closed versions only added to."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        super().__init__(spark, path)
        self.entity = entity

    def read(self, part: str = "rows") -> DataFrame | None:
        """All versions, or with ``applied`` the last order applied to each key; None if absent."""
        state = self.keyed()
        if state is None:
            return None
        if part == "applied":
            return state.select("id", *H.ORDER)
        return H.current_versions(state, self.entity).unionByName(self.final())


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse in the session's shared folder."""
        return cls(spark, new_run_dir(spark, label))

    def silver_path(self, entity: Entity) -> str:
        return f"{self.root}/silver/{entity.table}"

    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def dimension(self, entity: Entity) -> DimensionTable:
        return DimensionTable(self.spark, f"{self.root}/{entity.dimension}", entity)

    def read_silver(self, entity: Entity, schema=None) -> DataFrame:
        """The silver table of ``entity``; with ``schema`` an empty or absent table reads as no rows."""
        if schema is None:
            return self.spark.read.parquet(self.silver_path(entity))
        if not self.table(f"silver/{entity.table}").exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.silver_path(entity))
