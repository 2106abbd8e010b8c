"""The material master as a table to join with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import trim_all

def master_keys(materials: DataFrame) -> DataFrame:
    """Master rows keyed by ``lower(trim(material_code))`` with their active
    flag (NULL counts as active) and trimmed name; one row per key, an
    active row preferred."""
    m = (materials.filter(F.col("material_code").isNotNull())
         .select(F.lower(trim_all("material_code")).alias("key"),
                 F.col("material_code"),
                 F.coalesce(F.col("is_active"), F.lit(True)).alias("active"),
                 trim_all("material_name").alias("name"),
                 F.col("category")))
    best = F.max_by(F.struct("material_code", "name", "category"),
                    F.struct(F.col("active"), F.col("material_code")))
    return (m.groupBy("key").agg(best.alias("b"), F.max("active").alias("active"))
             .select("key", "active", "b.material_code", "b.name", "b.category"))
