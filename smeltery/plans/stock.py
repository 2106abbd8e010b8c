"""Changes of the stored stock table, revision by revision.

A stock workbook is saved again and again. Each save can add, correct or blank
stock values, and a blanked one must leave the stored table. The change log
says what every revision does to the table; applied in order to an empty
table it gives the stock load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.operators.layout import SHEET_REV, sheet_revisions
from smeltery.operators.merge import apply_changes, change_log
from smeltery.operators.sinks import upsert_table
from smeltery.plans.reports import BULK_STOCK, SINTER_YARD, as_yard_material, stock_by_revision, yard_days
from smeltery.sources.tables import read_table

STOCK_KEY = ["site", "material_code", "date_time"]


def bulk_versions(cells: DataFrame, materials: DataFrame) -> DataFrame:
    """Bulk stock of every key after each revision that touches it.

    A sheet revision counts from its own time to the sheet's next revision. A
    key's stock is the sum over the sheets that count at the time; few sheets
    name the same report time, so a key's list of them is short."""
    w = Window.partitionBy("site", "workbook", "sheet").orderBy("workbook_mtime")
    ends = sheet_revisions(cells).withColumn("until", F.lead("workbook_mtime").over(w))
    parts = stock_by_revision(cells, materials).join(ends, SHEET_REV)
    held = parts.groupBy(*STOCK_KEY).agg(F.sort_array(F.collect_list(
        F.struct(F.col("workbook_mtime").alias("since"), "until", "stock_mt"))).alias("parts"))
    times = F.array_distinct(F.array_compact(F.concat("parts.since", "parts.until")))
    at = held.withColumn("as_of", F.explode(times)).withColumn("parts", F.expr(
        "filter(parts, p -> p.since <= as_of AND (p.until IS NULL OR as_of < p.until))"))
    total = F.aggregate("parts.stock_mt", F.lit(0.0), lambda a, x: a + x)
    return at.select(*STOCK_KEY, "as_of", (F.size("parts") > 0).alias("present"), F.when(total > 0, total).alias("stock_mt"))


def yard_versions(cells: DataFrame, materials: DataFrame) -> DataFrame:
    """Sinter yard stock of every day after each revision that reports the day; blank or non-positive stock is absent."""
    days = yard_days(cells).groupBy("site", "date", "workbook_mtime").agg(
        F.max_by(F.struct("stock_mt", "retract"), F.struct("workbook", "sheet")).alias("last"))
    named = as_yard_material(days, materials)
    return named.select(*STOCK_KEY, F.col("workbook_mtime").alias("as_of"), (~F.col("last.retract")).alias("present"),
                        F.col("last.stock_mt").alias("stock_mt"))


def stock_changes(cells: DataFrame, materials: DataFrame) -> DataFrame:
    """What each workbook revision inserts into, updates in and deletes from the stock table."""
    versions = bulk_versions(cells.filter(F.col("workbook").contains(BULK_STOCK)), materials).unionByName(
        yard_versions(cells.filter(F.col("workbook").contains(SINTER_YARD)), materials))
    return change_log(versions, STOCK_KEY, "as_of", "present", "stock_mt").select(
        *STOCK_KEY, "as_of", "action", F.col("old").alias("old_stock_mt"), F.col("new").alias("new_stock_mt"))


def stock_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every insert, update and delete that revisions cause in the stock table."""
    return stock_changes(read_table(spark, base_dir, "sheet_cells"), read_table(spark, base_dir, "materials"))


def update_stock_table(spark: SparkSession, path: str, changes: DataFrame) -> int:
    """Apply change log rows to the stored stock table, deletes first; only the touched months are rewritten.

    Returns the number of rows in those months. A month left without stock keeps
    a row without material, as files cannot be emptied by overwriting partitions;
    `stored_stock` leaves it out."""
    rows = changes.select(*STOCK_KEY, "as_of", "action", F.col("new_stock_mt").alias("stock_mt"),
                          F.date_format("date_time", "yyyy-MM").alias("month"))

    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        merged = apply_changes(current.select(*STOCK_KEY, "stock_mt", "month"), new, STOCK_KEY, ["as_of"])
        kept = new.select("site", F.lit(None).cast("string").alias("material_code"), F.lit(None).cast("timestamp_ntz").alias("date_time"),
                          F.lit(None).cast("double").alias("stock_mt"), "month").distinct()
        return merged.filter(F.col("material_code").isNotNull()).unionByName(kept)

    return upsert_table(spark, path, rows, STOCK_KEY, ["site", "month"], merge=merge)


def stored_stock(spark: SparkSession, path: str) -> DataFrame:
    """The stock table kept by `update_stock_table`."""
    return spark.read.parquet(path).filter(F.col("material_code").isNotNull()).select(*STOCK_KEY, "stock_mt")
