"""Table discovery in report sheets stored as typed cells.

A sheet is a sparse grid: one row per non-blank cell. Finding header rows,
cutting bodies below them and reading cross-tabs are joins and aggregates
over that grid, grouped by sheet revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.text import collapse_space, number_from_text, trim_all

# One revision of one sheet.
SHEET_REV = ["site", "workbook", "workbook_mtime", "sheet"]


def sheet_revisions(cells: DataFrame) -> DataFrame:
    return cells.select(*SHEET_REV).distinct()


def cell_number(cells_num="num", cells_text="text") -> Column:
    """A number cell's value, else the number its text spells."""
    return F.coalesce(F.col(cells_num), number_from_text(cells_text))


def label_norm(c) -> Column:
    """Lower case with white space runs collapsed and trimmed."""
    return F.lower(collapse_space(c))


def row_cells(cells: DataFrame, row: int, name: str) -> DataFrame:
    """Cells of one fixed row as ``(sheet revision, col, name)`` text."""
    return cells.filter(F.col("row") == row).select(*SHEET_REV, "col", trim_all("text").alias(name))


def header_by_labels(cells: DataFrame, needles: dict[str, str], max_row: int) -> DataFrame:
    """Smallest row (<= ``max_row``) holding a text cell containing each
    needle; per needle the smallest such column. Every sheet revision is
    returned, with NULLs when no row qualifies."""
    t = label_norm("text")
    per_row = (cells.filter((F.col("row") <= max_row) & F.col("text").isNotNull())
               .groupBy(*SHEET_REV, "row")
               .agg(*[F.min(F.when(t.contains(n), F.col("col"))).alias(name) for name, n in needles.items()]))
    ok = per_row.dropna(subset=list(needles))
    best = ok.groupBy(*SHEET_REV).agg(F.min_by(F.struct("row", *needles), F.col("row")).alias("b"))
    found = best.select(*SHEET_REV, F.col("b.row").alias("header_row"), *[F.col(f"b.{n}").alias(n) for n in needles])
    return sheet_revisions(cells).join(found, SHEET_REV, "left")


def cut_at_gap(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Keep rows before the first row that follows more than ``gap`` empty
    rows (rows are distinct row numbers per key)."""
    w = Window.partitionBy(*keys).orderBy("row")
    big = (F.col("row") - F.lag("row").over(w) - 1) > gap
    return (rows.withColumn("__cut", F.sum(F.coalesce(big, F.lit(False)).cast("int"))
                            .over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .filter(F.col("__cut") == 0).drop("__cut"))


def numbered_duplicates(df: DataFrame, keys: list[str], name: str, order: str) -> DataFrame:
    """Second and later uses of a name, in ``order``, get ``_2``, ``_3``."""
    w = Window.partitionBy(*keys, name).orderBy(order)
    n = F.row_number().over(w)
    return df.withColumn(name, F.when(n > 1, F.concat(F.col(name), F.lit("_"), n.cast("string")))
                         .otherwise(F.col(name)))
