"""Operations on lab sheet cells: current revisions, sheet rows, markers,
carried-down dates and sheet-name resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.calendar import parse_day_first
from smeltery.functions.text import fold, trim_all
from smeltery.operators.dedup import keep_last

# A sheet row once every position holds its current cell. Sorts compare the
# row number first, which is faster than comparing texts that are mostly equal.
SHEET_ROW = ["row_no", "workbook", "sheet", "site"]
# A cell position inside a workbook; revisions of the workbook repeat it.
POSITION = [*SHEET_ROW, "col"]
# Neighbouring rows of a sheet, see `by_row_block`.
ROW_BLOCK = ["__block", "workbook", "sheet", "site"]
# A sheet row of one revision.
REVISION_ROW = ["site", "workbook", "workbook_mtime", "sheet", "row_no"]
# A sheet of one revision.
REVISION_SHEET = ["site", "workbook", "workbook_mtime", "sheet"]
# Texts that void a whole chemistry sheet row (compared after trimming;
# STOP in any case, the rest exactly). Empty means white space only.
ROW_MARKERS_ANY_CASE = ["STOP"]
ROW_MARKERS_EXACT = ["-", "na", ""]
CONTEXT_TEXTS = ["value_text", "date_text", "shift_text", "time_text", "tag_text"]


def _dealt_out(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition cells into as many parts as the session sets for shuffles.

    Cells compress to a small part of what they take when they are sorted or
    hashed. Left to the sizes of the compressed parts, Spark would merge many
    of them into one task that needs gigabytes; a given number is kept."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def by_sheet_row(df: DataFrame) -> DataFrame:
    """Hash-partition cells by sheet row once, so the per-position and
    per-row windows that follow need no further shuffle."""
    return _dealt_out(df, SHEET_ROW)


def by_sheet(df: DataFrame) -> DataFrame:
    """Hash-partition cells by the sheets of each revision, within which dates are carried down."""
    return _dealt_out(df, REVISION_SHEET)


def by_row_block(df: DataFrame, rows: int = 64) -> DataFrame:
    """Hash-partition cells by blocks of neighbouring sheet rows (``__block``).

    Samples of one shift mostly stand below each other. In one part they are
    summed up before they are moved again. Steps per position or row stay in
    their part if their keys include ``__block``."""
    return _dealt_out(df.withColumn("__block", F.floor(F.col("row_no") / rows)), ROW_BLOCK)


def row_contexts(lab: DataFrame, *cols: str) -> DataFrame:
    """The different contexts of each revision sheet row, partitioned by it.

    Context cells repeat on every cell of a row. Repeats go by hashing, so that a
    maximum of texts, which is found by sorting, sorts rows and not cells. Dealing
    the rows out again keeps the two steps apart; Spark would else drop the first."""
    return _dealt_out(_dealt_out(lab.select(*REVISION_ROW, *cols), REVISION_ROW).distinct(), REVISION_ROW)


def current_cells(df: DataFrame) -> DataFrame:
    """The latest revision of every cell position; exact repeats once."""
    return keep_last(by_sheet_row(df), POSITION, ["workbook_mtime"])


def of_sheets(df: DataFrame, *names: str) -> DataFrame:
    """Keep rows whose folded sheet name is one of ``names``.

    Most names only differ in case. Of the others, one search of the name as typed
    turns most away, so that only the rows of likely ones have their names folded."""
    typed = "|".join(r"\s+".join(rf"\Q{word}\E" for word in n.split(" ")) for n in names)
    return df.filter(F.lower("sheet").isin(list(names)) | F.col("sheet").rlike(rf"(?iU)^\s*({typed})\s*$") & fold("sheet").isin(list(names)))


def mapped_sheet(mapping: dict[str, str]) -> Column:
    """What ``mapping`` holds for the folded sheet name; a name that only differs in case needs no folding."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(m[F.lower("sheet")], m[fold("sheet")])


def sheet_mapped(df: DataFrame, mapping: dict[str, str], name: str) -> DataFrame:
    """Keep rows whose folded sheet name is a key of ``mapping`` and add the
    mapped value as column ``name``."""
    return of_sheets(df, *mapping).withColumn(name, mapped_sheet(mapping))


def is_marker(c) -> Column:
    t = trim_all(c)
    return F.upper(t).isin(ROW_MARKERS_ANY_CASE) | t.isin(ROW_MARKERS_EXACT)


def has_marker() -> Column:
    """Whether any text of the cell or its context is a marker."""
    return F.greatest(*[F.coalesce(is_marker(c), F.lit(False)) for c in CONTEXT_TEXTS])


def without_marker_rows(df: DataFrame, row_keys: list[str], marker: str | None = None) -> DataFrame:
    """Drop every row of a sheet row in which any text cell is a marker;
    ``marker`` names a column that already tells so for each cell."""
    w = Window.partitionBy(*row_keys)
    return (df.withColumn("__marked", F.max(has_marker() if marker is None else F.col(marker)).over(w))
              .filter(~F.col("__marked")).drop("__marked"))


def carried_dates(df: DataFrame, keys: list[str] = None) -> DataFrame:
    """Carry the raw date (typed cell, else text) down rows that have
    neither, within each revision's sheet; junk text is carried too.
    Adds ``raw_date_cell``, ``raw_date_text`` and ``filled``."""
    keys = keys or REVISION_SHEET
    has = F.col("date_cell").isNotNull() | F.col("date_text").isNotNull()
    raw = F.when(has, F.struct(F.col("date_cell").alias("c"),
                               F.when(F.col("date_cell").isNull(), F.col("date_text")).alias("t")))
    w = Window.partitionBy(*keys).orderBy("row_no", "col").rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumn("__raw", F.last(raw, ignorenulls=True).over(w))
    return (filled.withColumn("raw_date_cell", F.col("__raw.c"))
            .withColumn("raw_date_text", F.col("__raw.t"))
            .withColumn("filled", ~has & F.col("__raw").isNotNull())
            .drop("__raw"))


def raw_date(df: DataFrame) -> Column:
    """Parse a carried raw date: the cell's date, else day-first text."""
    return F.coalesce(F.to_date("raw_date_cell"), parse_day_first("raw_date_text"))
