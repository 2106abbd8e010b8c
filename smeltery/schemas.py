"""Schemas of the raw input tables.

Streaming readers need them up front, and tests use them to build small
inputs that match the stored tables exactly.
"""

from pyspark.sql import types as T

HOPPERS = 19

MATERIALS = T.StructType([
    T.StructField("material_code", T.StringType()),
    T.StructField("material_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

HOPPER_HISTORY = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("hopper_codes", T.ArrayType(T.StringType())),
    T.StructField("remark", T.StringType()),
])

CHARGE_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("report_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("charge_time", T.TimestampNTZType()),
    T.StructField("charge_no", T.LongType()),
] + [T.StructField(f"hopper_{i}_act", T.DoubleType()) for i in range(1, HOPPERS + 1)])

LAB_READINGS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("workbook_mtime", T.TimestampNTZType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("date_cell", T.TimestampNTZType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("shift_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("tag_text", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("value_num", T.DoubleType()),
    T.StructField("value_text", T.StringType()),
])

SHEET_CELLS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("workbook_mtime", T.TimestampNTZType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
])

FILE_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("seen_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("mtime", T.LongType()),
    T.StructField("isdir", T.BooleanType()),
])

TABLES = {
    "materials": MATERIALS,
    "hopper_history": HOPPER_HISTORY,
    "charge_rows": CHARGE_ROWS,
    "lab_readings": LAB_READINGS,
    "sheet_cells": SHEET_CELLS,
    "file_listings": FILE_LISTINGS,
}
