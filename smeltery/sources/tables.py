"""Parquet readers for the plant's raw tables.

Every reader names its schema, so a scan never infers types and column
pruning and predicate pushdown reach the Parquet files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<base_dir>/<name>.parquet``."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class PlantTables:
    """Lazy handles on the raw tables of one storage folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
