"""Report workbooks stored as typed cells: stock, production and hot metal.

Each load finds its table inside hand-edited sheets (header rows by label or
score, fixed positions, cross-tabs, sections ending at a marker row), cleans
the values and keys them by site, material and plant time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.calendar import (parse_day_first, plant_to_utc, received_clock_minutes)
from smeltery.functions.text import collapse_space, label_key, number_from_text, shortest_decimal, trim_all
from smeltery.operators.layout import (SHEET_REV, cell_number, cut_at_gap, header_by_labels, label_norm,
                                       numbered_duplicates, row_cells, sheet_revisions)
from smeltery.sources.tables import read_table

HOT_METAL = "HOT METAL AND SLAG"
BULK_STOCK = "BULK STOCK"
PRODUCTION = "DAILY PRODUCTION"
SINTER_YARD = "SP2 DAILY"
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
MONTH_NAMES = ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY", "AUGUST", "SEPTEMBER",
               "OCTOBER", "NOVEMBER", "DECEMBER"]


def _cells(spark, base_dir, title: str) -> DataFrame:
    return read_table(spark, base_dir, "sheet_cells").filter(F.col("workbook").contains(title))


def latest_sheets(cells: DataFrame) -> DataFrame:
    """The cells of each sheet's latest revision."""
    w = Window.partitionBy("site", "workbook", "sheet")
    return (cells.withColumn("__latest", F.max("workbook_mtime").over(w))
            .filter(F.col("workbook_mtime") == F.col("__latest")).drop("__latest"))


def _month_number(name) -> F.Column:
    """Month number of a three-letter (or SEPT) or full English month name."""
    n = F.upper(name)
    m = None
    for i, (short, full) in enumerate(zip(MONTHS, MONTH_NAMES), start=1):
        cond = (n == short) | (n == full) | ((n == "SEPT") if short == "SEP" else F.lit(False))
        m = F.when(cond, F.lit(i)) if m is None else m.when(cond, F.lit(i))
    return m


def cell_text(kind="kind", text="text", num="num") -> F.Column:
    """A cell as text: its text, or an integral number without the fraction,
    else the number in shortest form."""
    integral = F.col(num) == F.floor(F.col(num))
    as_num = F.when(integral & (F.abs(F.col(num)) < 1e15), F.col(num).cast("bigint").cast("string")) \
        .otherwise(shortest_decimal(num))
    return F.coalesce(F.col(text), as_num)


# --- hot metal ------------------------------------------------------------------

def fixed_header_table(spark: SparkSession, base_dir: str, header_row: int = 4, first_col: int = 1,
                       last_col: int = 26) -> DataFrame:
    """Body cells below a fixed header row, named by their column header."""
    cells = _cells(spark, base_dir, HOT_METAL)
    heads = (row_cells(cells.filter(F.col("col").between(first_col, last_col)), header_row, "header")
             .withColumn("header", F.upper("header")).filter(F.col("header").isNotNull() & (F.col("header") != "")))
    body = cells.filter(F.col("row") > header_row)
    return body.join(heads, [*SHEET_REV, "col"]).select(
        "workbook", "workbook_mtime", "sheet", "row", "col", "header", "kind", "text", "num", "ts")


# Hot-metal header fields and the label identifying each.
SCORE_FIELDS = {"SAMPLE ID": "sample_id", "DATE": "date", "CAST NO": "cast", "H.M.T.": "temperature",
                "RECD TIME": "received", "REPO TIME": "reported"}


def detect_header_by_score(spark: SparkSession, base_dir: str, search_rows: int = 15) -> DataFrame:
    """The top row holding date and cast labels that matches most fields."""
    cells = _cells(spark, base_dir, HOT_METAL)
    field = F.create_map(*[F.lit(x) for kv in SCORE_FIELDS.items() for x in kv])[F.upper(trim_all("text"))]
    hits = (cells.filter(F.col("row") <= search_rows).withColumn("field", field).filter(F.col("field").isNotNull())
            .groupBy(*SHEET_REV, "row").agg(F.collect_set("field").alias("fields")))
    cand = hits.filter(F.array_contains("fields", "date") & F.array_contains("fields", "cast")) \
        .withColumn("n", F.size("fields"))
    best = cand.groupBy(*SHEET_REV).agg(F.max_by(F.struct("row", "n"), F.struct("n", -F.col("row"))).alias("b"))
    return sheet_revisions(cells).join(best, SHEET_REV, "left").select(
        "workbook", "workbook_mtime", "sheet", F.col("b.row").alias("header_row"), F.col("b.n").cast("int")
        .alias("n_fields"))


# Labels whose specification row changes month to month and is ignored.
SPEC_IGNORED = ["H.M.T.", "%SI", "%P", "BASICITY"]


def two_row_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column keys from the label row and the specification row under it."""
    cells = _cells(spark, base_dir, HOT_METAL)
    lab = row_cells(cells, 4, "label")
    spec = row_cells(cells, 5, "spec")
    j = lab.join(spec, [*SHEET_REV, "col"], "full")
    blank_label = F.col("label").isNull() | (F.col("label") == "")
    blank_spec = F.col("spec").isNull() | (F.col("spec") == "")
    key = (F.when(blank_label, F.concat(F.lit("COL_"), F.col("col").cast("string")))
           .when(blank_spec | F.upper("label").isin(SPEC_IGNORED), F.col("label"))
           .otherwise(F.concat(F.col("label"), F.lit(" | "), F.col("spec"))))
    sulphur = F.when(F.upper("label") == "%S", F.when(blank_spec, F.lit("slag")).otherwise(F.lit("metal")))
    return j.select("workbook", "workbook_mtime", "sheet", "col", key.alias("header_key"), sulphur.alias("sulphur"))


def elastic_table(spark: SparkSession, base_dir: str, header_row: int = 4, last_col: int = 20,
                  extra_cols: int = 20, gap: int = 50) -> DataFrame:
    """Configured range widened to trailing headers, names made unique and
    the body cut at a long blank gap."""
    cells = _cells(spark, base_dir, HOT_METAL)
    heads = row_cells(cells, header_row, "name")
    nonblank = F.col("name").isNull() | (F.col("name") != "")
    wide = (heads.filter(F.col("col").between(last_col + 1, last_col + extra_cols) & nonblank)
            .groupBy(*SHEET_REV).agg(F.max("col").alias("lc")))
    revs = sheet_revisions(cells).join(wide, SHEET_REV, "left") \
        .withColumn("last_col", F.coalesce("lc", F.lit(last_col))).drop("lc")
    cols = revs.withColumn("col", F.explode(F.sequence(F.lit(1), F.col("last_col"))))
    named = cols.join(heads, [*SHEET_REV, "col"], "left").withColumn(
        "name", F.when(F.col("name").isNull() | (F.col("name") == ""),
                       F.concat(F.lit("UNNAMED_"), F.col("col").cast("string"))).otherwise(F.upper("name")))
    named = numbered_duplicates(named, SHEET_REV, "name", "col")
    body = (cells.filter(F.col("row") > header_row).join(revs, SHEET_REV)
            .filter(F.col("col") <= F.col("last_col")).select(*SHEET_REV, "row").distinct())
    last_row = cut_at_gap(body, SHEET_REV, gap).groupBy(*SHEET_REV).agg(F.max("row").alias("last_row"))
    return named.join(last_row, SHEET_REV, "left").select("workbook", "workbook_mtime", "sheet", "col", "name",
                                                          "last_row")


# Expected hot-metal headers by column position.
EXPECTED_COLUMNS = {1: "SAMPLE ID", 2: "DATE", 3: "CAST NO", 4: "H.M.T.", 5: "RECD TIME", 6: "REPO TIME"}


def positional_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected header per column position against the one observed."""
    cells = _cells(spark, base_dir, HOT_METAL)
    spark_ = cells.sparkSession
    exp = spark_.createDataFrame(list(EXPECTED_COLUMNS.items()), "col int, expected string")
    obs = cells.filter(F.col("row") == 4).select(*SHEET_REV, "col",
                                                 F.nullif(F.upper(collapse_space("text")), F.lit("")).alias("observed"))
    grid = sheet_revisions(cells).crossJoin(F.broadcast(exp))
    return (grid.join(obs, [*SHEET_REV, "col"], "left")
            .select("workbook", "workbook_mtime", "sheet", "col", "expected", "observed",
                    F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)).alias("ok")))


def require_headers(checked: DataFrame, report_dir: str) -> DataFrame:
    """Fail when an expected header is missing; every mismatch is written to ``report_dir`` first."""
    checked.filter(~F.col("ok")).write.parquet(report_dir)
    n = checked.sparkSession.read.parquet(report_dir).count()
    if n:
        raise ValueError(f"{n} unexpected headers, listed in {report_dir}")
    return checked


def _hot_metal_rows(cells: DataFrame, *more: F.Column) -> DataFrame:
    """Rows from 6 with a cast-number cell: date and received clock, and ``more`` aggregates of the row's cells."""
    body = cells.filter(F.col("row") >= 6)
    pos = body.groupBy(*SHEET_REV, "sheet_idx", "row").agg(
        *more,
        F.max(F.when(F.col("col") == 3, F.lit(True))).alias("has_cast"),
        F.max(F.when(F.col("col") == 2, F.col("ts"))).alias("date_ts"),
        F.max(F.when(F.col("col") == 2, F.col("text"))).alias("date_text"),
        F.max(F.when(F.col("col") == 5, cell_text_short())).alias("clock_text"))
    d = F.coalesce(F.to_date("date_ts"), parse_day_first("date_text"))
    parsed = (pos.filter(F.col("has_cast")).withColumn("date", d).filter(F.col("date").isNotNull())
              .withColumn("__mins", received_clock_minutes("clock_text")))
    day = F.col("date").cast("timestamp_ntz")
    dt = F.when(F.col("__mins").isNull(), day).otherwise(F.timestamp_add("MINUTE", F.col("__mins") - 16, day))
    return parsed.withColumn("date_time", dt.cast("timestamp_ntz")).drop("__mins")


def cell_text_short() -> F.Column:
    return F.coalesce(F.col("text"), shortest_decimal("num"))


def received_time_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot-metal sample times: date plus received clock, minus 16 minutes."""
    rows = _hot_metal_rows(_cells(spark, base_dir, HOT_METAL))
    return rows.select("workbook", "workbook_mtime", "sheet", "row", "date_time")


# Hot-metal labels (row 4, upper) to output columns; %S appears twice: the
# first is metal sulphur, the second slag sulphur.
HOT_METAL_FIELDS = {
    "SAMPLE ID": "lab_sample_id", "CAST NO": "cast_no", "H.M.T.": "temperature",
    "%C": "chem_pct_c", "%SI": "chem_pct_si", "%S": "chem_pct_s", "%P": "chem_pct_p", "%MN": "chem_pct_mn",
    "%TI": "chem_pct_ti", "%CR": "chem_pct_cr", "%V": "chem_pct_v", "%SIO2": "slag_pct_sio2",
    "%AL2O3": "slag_pct_al2o3", "%CAO": "slag_pct_cao", "%MGO": "slag_pct_mgo", "%MNO": "slag_pct_mno",
    "%FEO": "slag_pct_feo", "%TIO2": "slag_pct_tio2", "%S_2": "slag_pct_s", "%K2O": "slag_pct_k2o",
    "%NA2O": "slag_pct_na2o", "BASICITY": "slag_basicity", "T.BASICITY": "slag_t_basicity",
}
HOT_METAL_MEASURES = [v for v in HOT_METAL_FIELDS.values() if v not in ("lab_sample_id", "cast_no")]
# Cell texts meaning "no reading" in hot-metal sheets.
HOT_METAL_MARKERS = ["*", "NA", "na", "--", ""]
ID_NULLS = ["", "nan", "nat", "none"]


def hot_metal_readings(cells: DataFrame) -> DataFrame:
    """Every dated sheet row of the latest hot-metal sheets, with or without a cast number; markers are NULL."""
    cells = latest_sheets(cells)
    heads = row_cells(cells, 4, "label").withColumn("label", F.upper("label"))
    heads = numbered_duplicates(heads, SHEET_REV, "label", "col")
    fmap = F.create_map(*[F.lit(x) for kv in HOT_METAL_FIELDS.items() for x in kv])
    heads = heads.withColumn("field", fmap[F.col("label")]).filter(F.col("field").isNotNull()).drop("label")
    body = cells.filter(F.col("row") >= 6).join(heads, [*SHEET_REV, "col"], "left")
    txt = trim_all("text")
    value = F.when(~F.coalesce(txt.isin(HOT_METAL_MARKERS), F.lit(False)),
                   F.coalesce(F.col("num"), number_from_text("text")))
    ident = trim_all(cell_text())
    ident = F.when(~F.lower(ident).isin(ID_NULLS), ident)
    rows = _hot_metal_rows(
        body, F.count("field").alias("__known"),
        F.max(F.when(F.col("field") == "lab_sample_id", ident)).alias("lab_sample_id"),
        F.max(F.when(F.col("field") == "cast_no", ident)).alias("cast_no"),
        *[F.max(F.when(F.col("field") == f, value)).alias(f) for f in HOT_METAL_MEASURES])
    return rows.filter(F.col("__known") > 0).select(*SHEET_REV, "sheet_idx", "row", "lab_sample_id", "cast_no", *HOT_METAL_MEASURES, "date_time")


def hot_metal_analysis_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metal and slag chemistry per cast; the last reading of a cast wins."""
    j = hot_metal_readings(_cells(spark, base_dir, HOT_METAL)).filter(F.col("cast_no").isNotNull())
    wl = Window.partitionBy("site", "cast_no").orderBy(F.desc("workbook_mtime"), F.desc("sheet_idx"), F.desc("row"),
                                                       F.desc("workbook"))
    last = j.withColumn("__r", F.row_number().over(wl)).filter("__r = 1")
    return last.select("site", "cast_no", "lab_sample_id", "date_time",
                       *[F.when(F.col(f) > 0, F.col(f)).alias(f) for f in HOT_METAL_MEASURES])


def casts_by_run_date(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Casts of each run date, from the sheets of its month and of the months around it.

    A cast after midnight can be stored at the evening before and so belong to
    a date whose month has another sheet. A month's sheet in a workbook is the first
    that names it; a cast read twice keeps its last reading."""
    tag = F.explode(F.regexp_extract_all(F.upper("sheet"), F.lit(f"((?:{'|'.join(MONTHS)})-[0-9]{{2}})"), F.lit(1)))
    named = cells.groupBy("site", "workbook", "sheet").agg(F.max_by("sheet_idx", "workbook_mtime").alias("sheet_idx")).withColumn("tag", tag)
    first = named.groupBy("site", "workbook", "tag").agg(F.min_by("sheet", F.struct("sheet_idx", "sheet")).alias("sheet"))
    month = F.make_date(F.lit(2000) + F.right("tag", F.lit(2)).cast("int"), _month_number(F.left("tag", F.lit(3))), F.lit(1))
    months = first.groupBy("site", "workbook", "sheet").agg(F.collect_set(month).alias("months"))
    own = F.trunc("run_date", "month")
    rows = readings.filter(F.col("cast_no").isNotNull() & F.col("date_time").isNotNull()).withColumn("run_date", F.to_date("date_time")) \
        .join(months, ["site", "workbook", "sheet"]).filter(F.exists("months", lambda m: F.abs(F.months_between(m, own)) <= 1))
    w = Window.partitionBy("site", "run_date", "cast_no").orderBy(*[F.desc(c) for c in ("workbook_mtime", "sheet_idx", "row", "workbook", "sheet")])
    last = rows.withColumn("__r", F.row_number().over(w)).filter("__r = 1")
    return last.withColumn("adjacent", ~F.array_contains("months", own))


def hot_metal_month_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Casts of each run date and the sheet each was read from."""
    cells = _cells(spark, base_dir, HOT_METAL)
    return casts_by_run_date(hot_metal_readings(cells), cells).select(
        "site", "run_date", "cast_no", "date_time", "workbook", "sheet", "row", "adjacent")


# --- production ------------------------------------------------------------------

def _production_labels(cells: DataFrame) -> DataFrame:
    return (cells.filter(F.col("col").between(1, 7) & (F.col("row") >= 6) & F.col("text").isNotNull())
            .select(*SHEET_REV, "sheet_idx", "row", "col", F.col("text").alias("label"),
                    label_key("text").alias("norm")))


def production_values(cells: DataFrame) -> DataFrame:
    """Every number of the monthly production cross-tabs as reported, per site, date and metric."""
    days = (cells.filter((F.col("row") == 5) & (F.col("col") >= 8) & (F.col("kind") == "datetime"))
            .select(*SHEET_REV, "col", F.to_date("ts").alias("date")).filter(F.col("date").isNotNull()))
    labels = _production_labels(cells).filter(F.col("norm") != "")
    metrics = labels.groupBy(*SHEET_REV, "norm").agg(F.min("row").alias("row")).withColumnRenamed("norm", "metric")
    vals = cells.filter((F.col("row") >= 6) & (F.col("col") >= 8)) \
        .select(*SHEET_REV, "sheet_idx", "row", "col", cell_number().alias("value")) \
        .filter(F.col("value").isNotNull())
    j = vals.join(days, [*SHEET_REV, "col"]).join(metrics, [*SHEET_REV, "row"])
    w = Window.partitionBy("site", "date", "metric").orderBy(F.desc("workbook_mtime"), F.desc("sheet_idx"),
                                                             F.desc("workbook"), F.desc("sheet"))
    best = j.withColumn("__r", F.row_number().over(w)).filter("__r = 1")
    return best.select("site", "date", "metric", "value")


def daily_production_load(spark: SparkSession, base_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Tonnage per site, day and reported metric from monthly cross-tabs
    (``cells`` optionally replaces the stored sheet cells, e.g. a subset)."""
    cells = _cells(spark, base_dir, PRODUCTION) if cells is None else \
        cells.filter(F.col("workbook").contains(PRODUCTION))
    return production_values(cells).select(
        "site", plant_to_utc(F.col("date").cast("timestamp_ntz")).alias("date_time"), "metric",
        F.when(F.col("value") > 0, F.col("value")).alias("value"))


# Consumption metrics of the production reports and the burden column each one reports on.
CONSUMPTION_METRICS = {
    "ore 1 consumption": "ore_1_mt", "ore 2 consumption mt": "ore_2_mt", "ore 3 cons": "ore_3_mt", "ore 4": "ore_4_mt",
    "ore 5 consumption": "ore_5_mt", "sinter 1 consumption": "sinter_1_mt", "sinter 2 cons": "sinter_2_mt",
    "sinter 3 consumption": "sinter_3_mt", "pellet consumption": "pellet_1_mt", "dolomite consumption": "flux_1_mt",
    "quartzite consumption": "flux_2_mt", "limestone consumption": "flux_3_mt", "coke consumption own": "coke_1_mt",
    "coke consumption bought": "coke_2_mt", "nut coke consumption": "nut_coke_1_mt", "pci injection": "pci_mt",
}


def reported_consumption_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported consumption beside the tonnes charged, per site, day and burden column."""
    from smeltery.plans.charge import daily_burden_consumption
    column = F.create_map(*[F.lit(x) for kv in CONSUMPTION_METRICS.items() for x in kv])[F.col("metric")]
    reported = (production_values(_cells(spark, base_dir, PRODUCTION))
                .select("site", F.col("date").alias("day"), column.alias("column_name"), F.col("value").alias("reported_mt"))
                .filter(F.col("column_name").isNotNull()))
    charged = (daily_burden_consumption(spark, base_dir).filter(F.col("column_name").isin(list(CONSUMPTION_METRICS.values())))
               .select("site", "day", "column_name", F.col("tonnes").alias("charged_mt")))
    return reported.join(charged, ["site", "day", "column_name"], "full").withColumn("gap_mt", F.col("reported_mt") - F.col("charged_mt"))


# Production metrics and their label aliases, in rank order.
METRIC_ALIASES = {
    "hot_metal": ["hot metal production", "hm production"],
    "slag": ["slag generation"],
    "sinter_3": ["sinter 3 consumption", "sinter 3 cons"],
    "pci": ["pci injection"],
    "coke_1": ["coke consumption own"],
    "ore_2": ["ore 2 consumption mt", "ore 2 consumption"],
}


def alias_row_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row of each configured production metric by its label aliases."""
    cells = _cells(spark, base_dir, PRODUCTION)
    aliases = cells.sparkSession.createDataFrame(
        [(m, a, i) for m, al in METRIC_ALIASES.items() for i, a in enumerate(al, start=1)],
        "metric string, norm string, alias_rank int")
    hits = _production_labels(cells).join(F.broadcast(aliases), "norm")
    best = hits.groupBy(*SHEET_REV, "metric").agg(
        F.min_by(F.struct("row", "alias_rank"), F.struct("alias_rank", "row")).alias("b"))
    return best.select("workbook", "workbook_mtime", "sheet", "metric", F.col("b.row").alias("row"),
                       F.col("b.alias_rank").alias("alias_rank"))


# Known production metric names, in priority order.
METRIC_NAMES = ["ore 1 consumption", "ore 2 consumption", "ore 3 consumption", "ore 4 consumption",
                "ore 5 consumption", "sinter 1 consumption", "sinter 2 consumption", "sinter 3 consumption",
                "pellet consumption", "dolomite consumption", "limestone consumption", "quartzite consumption",
                "coke consumption", "nut coke consumption", "pci injection", "hot metal production",
                "slag generation", "total burden"]


def token_overlap_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each production label matched to the known name sharing most words."""
    cells = _cells(spark, base_dir, PRODUCTION)
    names = cells.sparkSession.createDataFrame([(n, i) for i, n in enumerate(METRIC_NAMES)],
                                               "name string, rank int") \
        .withColumn("name_tokens", F.split("name", " "))
    labels = _production_labels(cells).withColumn("tokens", F.split("norm", " ")) \
        .withColumn("tokens", F.filter("tokens", lambda t: t != ""))
    pairs = labels.crossJoin(F.broadcast(names)).withColumn(
        "shared", F.size(F.array_intersect(F.array_distinct("tokens"), "name_tokens")))
    score = F.when(F.col("norm") == F.col("name"), F.lit(1_000_000)).otherwise(F.col("shared"))
    best = pairs.groupBy(*SHEET_REV, "row", "col", "norm", "tokens").agg(
        F.max_by(F.struct("name", "shared", (F.col("norm") == F.col("name")).alias("eq")),
                 F.struct(score, -F.col("rank"))).alias("b"))
    eq = F.col("b.eq")
    matched = eq | (F.col("b.shared") > 0)
    return best.select("workbook", "workbook_mtime", "sheet", "row", "col", F.col("norm").alias("label"),
                       F.when(matched, F.col("b.name")).otherwise(F.col("norm")).alias("metric"),
                       F.when(eq, F.size("tokens")).when(matched, F.col("b.shared")).otherwise(F.lit(0))
                       .cast("int").alias("score"))


def sheet_by_period(spark: SparkSession, base_dir: str, start: str = "2025-04-01",
                    end: str = "2026-06-30") -> DataFrame:
    """Month sheet of each production workbook per run date, else its latest."""
    cells = _cells(spark, base_dir, PRODUCTION)
    sheets = cells.select("workbook", "sheet").distinct()
    t = trim_all("sheet")
    mon_re = r"^([A-Za-z]{3})'(\d{2})$"
    month = F.when(t.rlike(mon_re), F.make_date(F.lit(2000) + F.regexp_extract(t, mon_re, 2).cast("int"),
                                                _month_number(F.regexp_extract(t, mon_re, 1)), F.lit(1)))
    sheets = sheets.withColumn("month", month)
    fy = F.regexp_extract("workbook", r"(\d{2})-(\d{2})", 1).try_cast("int")
    wbs = sheets.select("workbook").distinct().withColumn("fy", fy).filter(F.col("fy").isNotNull())
    fy_start = F.make_date(F.lit(2000) + F.col("fy"), F.lit(4), F.lit(1))
    fy_end = F.make_date(F.lit(2001) + F.col("fy"), F.lit(3), F.lit(31))
    lo = F.greatest(fy_start, F.lit(start).cast("date"))
    hi = F.least(fy_end, F.lit(end).cast("date"))
    runs = wbs.filter(lo <= hi).withColumn("run_date", F.explode(F.sequence(lo, hi))).select("workbook", "run_date")
    dated = sheets.filter(F.col("month").isNotNull())
    exact = (runs.join(dated, (runs.workbook == dated.workbook) &
                       (F.trunc(runs.run_date, "month") == dated.month))
             .groupBy(runs.workbook, runs.run_date).agg(F.min("sheet").alias("exact_sheet")))
    latest = dated.groupBy("workbook").agg(F.max_by("sheet", F.struct("month", F.col("sheet"))).alias("latest_sheet"))
    out = runs.join(exact, ["workbook", "run_date"], "left").join(latest, "workbook")
    return out.select("workbook", "run_date", F.coalesce("exact_sheet", "latest_sheet").alias("sheet"),
                      F.col("exact_sheet").isNull().alias("fallback"))


# --- stock -----------------------------------------------------------------------

def stock_headers(cells: DataFrame) -> DataFrame:
    h = header_by_labels(cells, {"particulars_col": "particulars", "stock_col": "physical stock"}, 20)
    return h


def detect_header_by_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header row of each bulk stock sheet (NULL when none is found)."""
    h = stock_headers(_cells(spark, base_dir, BULK_STOCK))
    return h.select("workbook", "workbook_mtime", "sheet", "header_row", "particulars_col", "stock_col")


def missing_headers(headers: DataFrame) -> DataFrame:
    """Sheets whose header row was not found, reported as errors."""
    return headers.filter(F.col("header_row").isNull())


def stock_section(cells: DataFrame) -> DataFrame:
    """Material and stock rows between the header and the sinter plant row,
    with the sheet's report time.

    Header, end and time are windows over the sheet revision, so the cells
    are shuffled once."""
    sheet, line = Window.partitionBy(*SHEET_REV), Window.partitionBy(*SHEET_REV, "row")
    text = F.when(F.col("row") <= 20, label_norm("text"))
    c = cells.repartition(*SHEET_REV).withColumn("__p", F.min(F.when(text.contains("particulars"), F.col("col"))).over(line)) \
        .withColumn("__s", F.min(F.when(text.contains("physical stock"), F.col("col"))).over(line))
    both = F.col("__p").isNotNull() & F.col("__s").isNotNull()
    c = c.withColumn("__h", F.min(F.when(both, F.struct("row", F.col("__p").alias("p"), F.col("__s").alias("s")))).over(sheet)) \
        .withColumn("__t", F.min(F.when(_is_report_time(), F.struct("row", "col", "ts"))).over(sheet)) \
        .filter((F.col("row") > F.col("__h.row")) & F.col("col").isin(F.col("__h.p"), F.col("__h.s")))
    label = F.when(F.col("col") == F.col("__h.p"), F.col("text"))
    end = F.min(F.when(F.lower(label).contains("sinter plant"), F.col("row"))).over(sheet)
    c = c.withColumn("__end", end).filter(F.col("__end").isNull() | (F.col("row") < F.col("__end")))
    in_stock = F.col("col") == F.col("__h.s")
    rows = c.groupBy(*SHEET_REV, "row").agg(
        F.max(trim_all(label)).alias("label"), F.max(F.when(in_stock, cell_number())).alias("stock_num"),
        F.max(F.when(in_stock, F.col("text"))).alias("stock_text"), F.max("__t.ts").alias("__ts"))
    return rows.filter(F.col("label") != "").withColumn("report_time", F.coalesce("__ts", _sheet_day())).drop("__ts")


def section_until_marker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock sheet rows from the header down to the sinter plant section."""
    s = stock_section(_cells(spark, base_dir, BULK_STOCK))
    return s.select("workbook", "workbook_mtime", "sheet", "row", "label", "stock_num", "stock_text")


def _is_report_time() -> F.Column:
    """A plausible datetime cell in the top rows."""
    return (F.col("row") <= 8) & (F.col("kind") == "datetime") & F.year("ts").between(2000, 2100)


def _sheet_day() -> F.Column:
    """Midnight of the day that a sheet ``dd.MM`` of a monthly workbook is named for."""
    name = trim_all("sheet")
    yy = F.regexp_extract("workbook", r"([A-Za-z]{3})'(\d{2})", 2)
    return F.when(name.rlike(r"^\d{2}\.\d{2}$") & (yy != ""),
                  F.make_date(F.lit(2000) + yy.cast("int"), F.substring(name, 4, 2).cast("int"),
                              F.substring(name, 1, 2).cast("int"))).cast("timestamp_ntz")


def report_times(cells: DataFrame) -> DataFrame:
    """Report time per stock sheet revision: first plausible datetime cell in
    the top rows, else the sheet's day at midnight."""
    first = cells.filter(_is_report_time()).groupBy(*SHEET_REV).agg(F.min_by("ts", F.struct("row", "col")).alias("cell_time"))
    revs = sheet_revisions(cells).join(first, SHEET_REV, "left")
    return revs.select(*SHEET_REV, F.coalesce("cell_time", _sheet_day()).alias("report_time"),
                       F.col("cell_time").isNotNull().alias("from_cell"))


def sheet_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report time printed near the top of each stock sheet."""
    return report_times(_cells(spark, base_dir, BULK_STOCK)).select(
        "workbook", "workbook_mtime", "sheet", "report_time", "from_cell")


# Stock label resolution: an exact alias, then keyword rules in order.
EXACT_ALIASES = {"ore lot a crushed rom 10 40mm north mine": ("ore_a_rom_mt", "ore_5")}
KEYWORD_RULES = [
    (["ore lot a", "rom"], "ore_a_rom_mt", "ore_5"),
    (["ore lot a", "lumps"], "ore_a_lumps_mt", None),
    (["ore lot b", "fines"], "ore_b_fines_mt", "ore_2"),
    (["c l o"], "ore_c_clo_mt", "ore_3"),
    (["pellet"], "pellet_a_mt", "pellet_1"),
    (["dolomite"], "dolomite_mt", "flux_1"),
    (["lime stone"], "limestone_mt", "flux_3"),
    (["quartzite"], "quartzite_mt", "flux_2"),
    (["coke", "own"], "coke_own_mt", "coke_1"),
    (["coke", "imported"], "coke_bought_mt", "coke_2"),
    (["nut coke"], "nut_coke_mt", "nut_coke_1"),
    (["pci"], "pci_mt", "pci"),
    (["mill scale"], "mill_scale_mt", None),
]


def resolve_aliases(labels: DataFrame, label: str = "label") -> DataFrame:
    """Report key and database code of each distinct label."""
    spark = labels.sparkSession
    rules = spark.createDataFrame(
        [(i, ph, k, c) for i, (ph, k, c) in enumerate(KEYWORD_RULES)],
        "priority int, phrases array<string>, report_key string, db_code string")
    exact = spark.createDataFrame([(n, k, c) for n, (k, c) in EXACT_ALIASES.items()],
                                  "norm string, x_key string, x_code string")
    d = labels.select(label).distinct().withColumn("norm", label_key(label))
    padded = F.concat(F.lit(" "), F.col("norm"), F.lit(" "))
    hit = (d.crossJoin(F.broadcast(rules))
           .filter(F.forall("phrases", lambda p: padded.contains(F.concat(F.lit(" "), p, F.lit(" ")))))
           .groupBy(label).agg(F.min_by(F.struct("report_key", "db_code"), "priority").alias("r")))
    return (d.join(F.broadcast(exact), "norm", "left").join(hit, label, "left")
            .select(label, F.when(F.col("x_key").isNotNull(), F.col("x_key")).otherwise(F.col("r.report_key"))
                    .alias("report_key"),
                    F.when(F.col("x_key").isNotNull(), F.col("x_code")).otherwise(F.col("r.db_code"))
                    .alias("db_code")))


def resolve_material_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report key and database code of each stock report label."""
    return resolve_aliases(stock_section(_cells(spark, base_dir, BULK_STOCK)))


def resolve_codes(keys: DataFrame, materials: DataFrame) -> DataFrame:
    """Master spelling of each report key's material: the database code,
    else the key, tried as is and then without a trailing ``_mt``."""
    m = (materials.filter(F.col("material_code").isNotNull())
         .groupBy(F.lower("material_code").alias("k")).agg(F.min("material_code").alias("code")))
    cand = F.lower(F.coalesce("db_code", "report_key"))
    k = keys.withColumn("c1", cand).withColumn("c2", F.regexp_replace(cand, "_mt$", ""))
    a = m.select(F.col("k").alias("c1"), F.col("code").alias("m1"))
    b = m.select(F.col("k").alias("c2"), F.col("code").alias("m2"))
    return (k.join(a, "c1", "left").join(b, "c2", "left")
            .select(*keys.columns, F.coalesce("m1", "m2").alias("material_code")))


def resolve_material_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master material code of each stock report key."""
    al = resolve_aliases(stock_section(_cells(spark, base_dir, BULK_STOCK)))
    keys = al.filter(F.col("report_key").isNotNull()).select("report_key", "db_code").distinct()
    return resolve_codes(keys, read_table(spark, base_dir, "materials"))


def stock_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed stock per report key at each report time, as a map."""
    return stocks_by_time(_cells(spark, base_dir, BULK_STOCK))


def stocks_by_time(cells: DataFrame) -> DataFrame:
    sec = stock_section(cells).filter(F.col("stock_num").isNotNull())
    al = resolve_aliases(sec).filter(F.col("report_key").isNotNull())
    per = sec.join(al, "label").groupBy("site", "report_time", "report_key").agg(F.sum("stock_num").alias("s"))
    return per.groupBy("site", "report_time").agg(
        F.map_from_entries(F.collect_list(F.struct("report_key", "s"))).alias("stocks"))


def yard_days(cells: DataFrame) -> DataFrame:
    """Sinter yard stock per day of every monthly cross-tab sheet revision."""
    name = F.upper(trim_all("sheet"))
    m_re = r"^([A-Z]+)[- ](\d{4})$"
    mname = F.regexp_extract(name, m_re, 1)
    year = F.regexp_extract(name, m_re, 2).try_cast("int")
    month = F.when(name.rlike(m_re), _month_number(mname))
    sheets = cells.select(*SHEET_REV).distinct().withColumn("month_start", F.make_date(year, month, F.lit(1))) \
        .filter(F.col("month_start").isNotNull())
    top = cells.filter(F.col("row") <= 80)
    c1 = F.lower(trim_all(F.col("text")))
    anchors = top.filter(F.col("col") == 1).groupBy(*SHEET_REV).agg(
        F.min(F.when(c1 == "date", F.col("row"))).alias("date_row"),
        F.min(F.when(F.lower(F.col("text")).contains("stock qty"), F.col("row"))).alias("stock_row"))
    s = sheets.join(anchors, SHEET_REV).filter(F.col("stock_row").isNotNull()) \
        .withColumn("date_row", F.coalesce("date_row", F.lit(5)))
    dcells = top.filter(F.col("kind") == "number").join(s, SHEET_REV) \
        .filter(F.col("row") == F.col("date_row")) \
        .filter((F.col("num") == F.floor("num")) & (F.col("num") >= 1) &
                (F.col("num") <= F.dayofmonth(F.last_day("month_start"))))
    days = dcells.groupBy(*SHEET_REV, "month_start", "stock_row", F.col("num").cast("int").alias("d")) \
        .agg(F.min("col").alias("col"))
    stock = top.select(*SHEET_REV, F.col("row").alias("stock_row"), "col", "kind", "num")
    j = days.join(stock, [*SHEET_REV, "stock_row", "col"], "left")
    is_num = F.col("kind") == "number"
    return j.select("site", "workbook_mtime", "workbook", "sheet",
                    F.date_add("month_start", F.col("d") - 1).alias("date"),
                    F.when(is_num & (F.col("num") > 0), F.col("num")).alias("stock_mt"),
                    (~F.coalesce(is_num & (F.col("num") > 0), F.lit(False))).alias("retract"))


def yard_stock(cells: DataFrame) -> DataFrame:
    """Sinter yard stock per site and day, as last reported."""
    w = Window.partitionBy("site", "date").orderBy(F.desc("workbook_mtime"), F.desc("workbook"), F.desc("sheet"))
    return yard_days(cells).withColumn("__r", F.row_number().over(w)).filter("__r = 1").select(
        "site", "date", "stock_mt", "retract")


def crosstab_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sinter yard stock per site and day, flagging blank or non-positive."""
    return yard_stock(_cells(spark, base_dir, SINTER_YARD))


SINTER_MATERIAL = "sinter_3"


def stock_retractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored sinter stock keys to delete because the sheet value is gone."""
    y = yard_stock(_cells(spark, base_dir, SINTER_YARD)).filter("retract")
    return y.select("site", F.lit(SINTER_MATERIAL).alias("material_code"),
                    F.col("date").cast("timestamp_ntz").alias("date_time")).distinct()


def active_materials_of(materials: DataFrame) -> DataFrame:
    """Master rows of materials in use; an unset flag counts as active."""
    return materials.filter(F.coalesce("is_active", F.lit(True)))


def stock_by_revision(cells: DataFrame, materials: DataFrame) -> DataFrame:
    """Tonnes per material and report time in each stock sheet revision."""
    sec = stock_section(cells).filter(F.col("stock_num").isNotNull())
    al = resolve_aliases(sec).filter(F.col("report_key").isNotNull())
    codes = resolve_codes(al, active_materials_of(materials)).filter(F.col("material_code").isNotNull())
    return sec.join(codes.select("label", "material_code"), "label").groupBy(
        *SHEET_REV, "material_code", F.col("report_time").alias("date_time")).agg(F.sum("stock_num").alias("stock_mt"))


def bulk_stock_rows(spark: SparkSession, base_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Bulk stock per site, material and report time, before sink rules."""
    cells = (read_table(spark, base_dir, "sheet_cells") if cells is None else cells).filter(F.col("workbook").contains(BULK_STOCK))
    cells = latest_sheets(cells)
    per_sheet = stock_by_revision(cells, read_table(spark, base_dir, "materials"))
    return per_sheet.groupBy("site", "material_code", "date_time").agg(F.sum("stock_mt").alias("stock_mt"))


def as_yard_material(yard: DataFrame, materials: DataFrame) -> DataFrame:
    """Yard stock as the sinter material, if that is active."""
    known = active_materials_of(materials).select(F.lower("material_code").alias("material_code")).distinct()
    return (yard.withColumn("material_code", F.lit(SINTER_MATERIAL)).withColumn("date_time", F.col("date").cast("timestamp_ntz"))
            .join(known, "material_code", "left_semi"))


def material_stock_load(spark: SparkSession, base_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Tonnes per material and report time: bulk stock plus sinter yard.
    ``cells`` optionally replaces the stored cells, e.g. those up to some revision."""
    cells = read_table(spark, base_dir, "sheet_cells") if cells is None else cells
    bulk = bulk_stock_rows(spark, base_dir, cells).withColumn(
        "stock_mt", F.when(F.col("stock_mt") > 0, F.col("stock_mt")))
    yard = yard_stock(cells.filter(F.col("workbook").contains(SINTER_YARD))).filter(~F.col("retract"))
    return bulk.unionByName(as_yard_material(yard, read_table(spark, base_dir, "materials")).select(*bulk.columns))


def stock_consumption_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stock change beside tonnes charged, per site and material."""
    from smeltery.plans.charge import burden_rows, daily_consumption
    bulk = bulk_stock_rows(spark, base_dir).withColumn("date", F.to_date("date_time"))
    daily = bulk.groupBy("site", "material_code", "date").agg(F.max_by("stock_mt", "date_time").alias("stock"))
    w = Window.partitionBy("site", "material_code").orderBy("date")
    paired = daily.withColumn("prev_date", F.lag("date").over(w)).withColumn("prev", F.lag("stock").over(w)) \
        .filter(F.col("prev_date") == F.date_sub("date", 1))
    cons = daily_consumption(burden_rows(read_table(spark, base_dir, "charge_rows"),
                                         read_table(spark, base_dir, "hopper_history")))
    cons = cons.select("site", F.col("day").alias("date"), F.col("column_name"), "tonnes")
    j = paired.withColumn("column_name", F.concat("material_code", F.lit("_mt"))) \
        .join(cons, ["site", "date", "column_name"], "left")
    consumed = F.coalesce("tonnes", F.lit(0.0))
    return j.select("site", "material_code", "date", (F.col("stock") - F.col("prev")).alias("stock_change"),
                    consumed.alias("consumed"), (F.col("stock") - F.col("prev") + consumed).alias("gap"))
