"""Materials that the loads leave out because the master doesn't list them as active."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import master_keys
from smeltery.plans.lab import chemistry_rows, dust_basic_rows, dust_chemical_rows, fines_rows
from smeltery.plans.reports import BULK_STOCK, SINTER_MATERIAL, SINTER_YARD, latest_sheets, resolve_aliases, stock_section, yard_stock
from smeltery.sources.tables import read_table

LAB_ROWS = {"rm_chemistry_load": chemistry_rows, "fines_analysis_load": fines_rows, "dust_basic_load": dust_basic_rows,
            "dust_chemical_load": dust_chemical_rows}


def stocked_codes(cells: DataFrame) -> DataFrame:
    """Report times per site and code of everything that the stock sheets list, known or not."""
    section = stock_section(latest_sheets(cells.filter(F.col("workbook").contains(BULK_STOCK)))).filter(F.col("stock_num").isNotNull())
    keys = resolve_aliases(section).filter(F.col("report_key").isNotNull())
    bulk = section.join(keys.select("label", F.coalesce("db_code", "report_key").alias("material_code")), "label")
    yard = yard_stock(cells.filter(F.col("workbook").contains(SINTER_YARD))).filter(~F.col("retract"))
    return (bulk.select("site", "material_code", F.col("report_time").alias("date_time"))
            .union(yard.select("site", F.lit(SINTER_MATERIAL), F.col("date").cast("timestamp_ntz"))).distinct())


def not_active(counts: DataFrame, materials: DataFrame) -> DataFrame:
    """The counted codes that are not active in the master, and why.

    A stock code may stand in the master without its trailing ``_mt``; it is active if either form is."""
    master = master_keys(materials)
    short = F.when(F.col("load") == "material_stock_load", F.regexp_replace(F.lower("material_code"), "_mt$", "")).otherwise(F.lower("material_code"))
    found = (counts.withColumn("__short", short)
             .join(master.select(F.col("key").alias("__key"), F.col("active").alias("__a")), F.lower("material_code") == F.col("__key"), "left")
             .join(master.select(F.col("key").alias("__short"), F.col("active").alias("__b")), "__short", "left"))
    active = F.coalesce("__a", F.lit(False)) | F.coalesce("__b", F.lit(False))
    known = F.coalesce("__a", "__b").isNotNull()
    return found.filter(~active).select("load", "site", "material_code", F.when(known, "inactive").otherwise("unknown").alias("reason"), "rows")


def skipped_materials_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes left out by the lab and stock loads, with the rows that each would have given."""
    lab, cells = read_table(spark, base_dir, "lab_readings"), read_table(spark, base_dir, "sheet_cells")
    rows = {load: of(lab) for load, of in LAB_ROWS.items()} | {"material_stock_load": stocked_codes(cells)}
    counts = [r.groupBy("site", "material_code").agg(F.count(F.lit(1)).alias("rows")).withColumn("load", F.lit(load)) for load, r in rows.items()]
    return not_active(reduce(DataFrame.unionByName, counts), read_table(spark, base_dir, "materials"))
