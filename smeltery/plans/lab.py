"""Lab sheet loads: shift chemistry, sieve analysis, strength, dust and ash.

Lab workbooks are read into ``lab_readings``: one row per non-header cell with
the row's context cells (date, shift, clock, tag) repeated. Every load first
keeps the current revision of each cell position, then cleans values, places
rows on the plant calendar and aggregates per material and shift or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.calendar import (parse_day_first, plant_to_utc, shift_letter, shift_time,
                                         sheet_date, strict_clock_seconds, month_start)
from smeltery.functions.text import (alnum_lower, alnum_upper, cell_text, exact_mean, fold, lab_number, round_half_away,
                                     strict_number, trim_all)
from smeltery.operators.cells import (POSITION, REVISION_ROW, SHEET_ROW, by_row_block, by_sheet, carried_dates, current_cells,
                                      has_marker, mapped_sheet, of_sheets, raw_date, row_contexts, sheet_mapped, without_marker_rows)
from smeltery.operators.dedup import keep_last
from smeltery.operators.joins import master_keys
from smeltery.operators.merge import null_negative, null_non_positive
from smeltery.sources.tables import read_table

# Shift chemistry sheets (folded names) and the material each one reports.
CHEMISTRY_SHEETS = {
    **{f"ore grade {c}": f"ore_{i}" for i, c in enumerate("abcdefgh", start=1)},
    "pellet a": "pellet_1", "flux dolo": "flux_1", "flux lime": "flux_3",
    "coke own": "coke_1", "nut coke": "nut_coke_1", "pci lab 2": "pci",
}
# Sieve sheets and their materials.
FINES_SHEETS = {"fines coke": "coke_1", "fines sinter": "sinter_3", "fines ore a": "ore_1",
                "fines dolo": "flux_1", "fines pellet": "pellet_1"}
# Standard sieve size classes.
PLUS_SIZES = [100, 90, 80, 70, 60, 50, 40, 30, 25, 20, 16, 12, 10, 8, 6, 5]
MINUS_SIZES = [10, 6, 5]
SIZE_CLASSES = [f"plus_{n}mm" for n in PLUS_SIZES] + [f"minus_{n}mm" for n in MINUS_SIZES]
# Strength test sheets: material and the headers of property_1..4.
STRENGTH_SHEETS = {"coke": ("coke_1", ["M-40", "M-10", "CRI", "CSR"], False),
                   "sp2 product": ("sinter_3", ["AI", "TI", "RDI", "RI"], True)}
# Dust proximate analysis: block tags and header fields.
DUST_BLOCKS = {"dc dust": "dust_1", "gas cleaning dust": "dust_2"}
DUST_BASIC_FIELDS = {"FE TOTAL": "fe_total", "LOI": "loi", "ASH": "ash", "VM": "vm", "FC": "fc"}
# Dust oxide sheets, the plant they must be for, and their fields.
DUST_CHEMICAL_SHEETS = {"dc dust": "dust_1", "gas cleaning dust": "dust_2"}
DUST_CHEMICAL_FIELDS = ["fe2o3", "sio2", "al2o3", "tio2", "mno", "cao", "mgo", "na2o", "k2o", "p2o5",
                        "so3", "cr2o3", "zno", "pbo", "loi"]
DUST_PLANT = "BF2"
# Ash chemistry fields in table order.
ASH_FIELDS = ["im", "ash", "vm", "fc", "sio2", "al2o3", "cao", "mgo", "fe2o3", "s_in_material",
              "p_in_material", "na2o", "k2o", "total_alkali_in_material", "tio2"]
ASH_SIMPLE = ["IM", "ASH", "VM", "FC", "SIO2", "AL2O3", "CAO", "MGO", "FE2O3", "NA2O", "K2O", "TIO2"]


def _lab(spark, base_dir):
    return read_table(spark, base_dir, "lab_readings")


def _active_codes(spark, base_dir) -> DataFrame:
    m = master_keys(read_table(spark, base_dir, "materials"))
    return m.filter("active").select(F.col("key").alias("__code"))


def only_active(df: DataFrame, active: DataFrame, code: str = "material_code") -> DataFrame:
    """Keep rows whose code is active in the master (case-insensitive)."""
    return df.join(active, F.lower(F.col(code)) == F.col("__code"), "left_semi")


# --- per-cell cleaning -----------------------------------------------------

def clean_values(lab: DataFrame) -> DataFrame:
    """Every cell with its strict and lenient lab number."""
    return lab.select("site", "workbook", "workbook_mtime", "sheet", "row_no", "col", "header",
                      strict_number("value_num", "value_text").alias("strict_value"),
                      lab_number("value_num", "value_text").alias("lab_value"))


def clean_lab_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict and lenient numbers of every lab cell, repeats kept."""
    return clean_values(_lab(spark, base_dir))


def drop_marker_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab cells of the sheet rows that carry no stop or dash marker."""
    lab = _lab(spark, base_dir)
    return without_marker_rows(lab, REVISION_ROW).select(
        "workbook", "workbook_mtime", "sheet", "row_no", "col", "header", "value_num", "value_text")


def _revision_rows(lab: DataFrame, *cols) -> DataFrame:
    """One row per revision sheet row with the max of each context column."""
    return row_contexts(lab, *cols).groupBy(*REVISION_ROW).agg(*[F.max(c).alias(c) for c in cols])


def forward_fill_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sheet row's raw date, carried down from above when blank, parsed."""
    rows = _revision_rows(_lab(spark, base_dir), "date_cell", "date_text").withColumn("col", F.lit(0))
    filled = carried_dates(rows)
    return filled.select("workbook", "workbook_mtime", "sheet", "row_no", "raw_date_cell", "raw_date_text",
                         raw_date(filled).alias("date"), "filled")


def shift_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift letter and stored plant time of every sheet row with a shift."""
    rows = _revision_rows(_lab(spark, base_dir), "date_cell", "date_text", "shift_text") \
        .filter(F.col("shift_text").isNotNull())
    d = sheet_date("date_cell", "date_text")
    s = shift_letter("shift_text")
    return rows.select("workbook", "workbook_mtime", "sheet", "row_no", s.alias("shift"),
                       shift_time(d, s).alias("date_time"))


def strict_clock_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strength test clocks of the sinter product sheet, in seconds."""
    lab = _lab(spark, base_dir).filter(fold("sheet") == "sp2 product")
    rows = _revision_rows(lab, "time_text")
    return rows.select("workbook", "workbook_mtime", "sheet", "row_no", "time_text",
                       strict_clock_seconds("time_text").alias("clock_seconds"))


# --- sieve classes -----------------------------------------------------------

def size_class(header) -> F.Column:
    """Standard size class of a free-text sieve header, NULL if none."""
    h = F.upper(F.col(header) if isinstance(header, str) else header)
    h = F.regexp_replace(h, " ", " ")
    h = F.regexp_replace(h, "[‐‑‒–—−]", "-")
    h = F.translate(h, "%()_<", "    -")
    for word, sign in (("PLUS", "+"), ("MINUS", "-"), ("BELOW", "-")):
        h = F.replace(h, F.lit(word), F.lit(sign))

    # One search finds the first plus size, else the first minus size; texts with MESH have none.
    # Every step names the one before it once, as each mention would search the text again.
    size = r"\s*[0-9]+\s*(?:MM)?(?![0-9A-Z])"
    found = F.regexp_extract(h, rf"(?s)^(?!.*MESH)(?:.*?(?=[+]{size})|.*?(?=[-]{size}))([+-]\s*[0-9]+)", 1)
    signed = {f"{'+' if c.startswith('plus') else '-'}{c.split('_')[1][:-2]}": c for c in SIZE_CLASSES}
    return F.create_map(*[F.lit(x) for kv in signed.items() for x in kv])[F.regexp_replace(found, r"(?<=[+-])\s*0*", "")]


def sieve_size_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size class of every distinct header of the sieve sheets."""
    lab = _lab(spark, base_dir).filter(F.upper(trim_all("sheet")).startswith("FINES"))
    return lab.select("header").distinct().select("header", size_class("header").alias("size_class"))


# --- shift chemistry -----------------------------------------------------------

def chemistry_cells(lab: DataFrame, drop_markers: bool = False) -> DataFrame:
    """Current cells of the shift chemistry sheets with material, date,
    shift and strict value; optionally without marker rows (checked over
    all cells of a row before rows lacking a date or shift are dropped).

    Texts are parsed before the cells are dealt out, so that only what is
    read from them is moved and sorted."""
    d = F.coalesce(F.to_date("date_cell"), parse_day_first("date_text", ["dd-MM-yyyy"]))
    parsed = of_sheets(lab, *CHEMISTRY_SHEETS).withColumns({
        "date": d, "shift": shift_letter("shift_text"), "value": strict_number("value_num", "value_text"), "__marker": has_marker()})
    cells = keep_last(by_row_block(parsed), ["__block", *POSITION], ["workbook_mtime"])
    if drop_markers:
        cells = without_marker_rows(cells, ["__block", *SHEET_ROW], "__marker")
    return (cells.filter(F.col("date").isNotNull() & F.col("shift").isNotNull())
            .withColumn("material_code", mapped_sheet(CHEMISTRY_SHEETS)).drop("__block", "__marker"))


def gated_mean(value: str = "value") -> list:
    """Row count, numeric count and the mean of non-zero values when at least
    half the rows are numeric."""
    n_rows = F.count(F.lit(1))
    n_num = F.count(value)
    mean = exact_mean(F.when(F.col(value) != 0, F.col(value)))
    return [n_rows.alias("n_rows"), n_num.alias("n_numeric"),
            F.when(n_num * 2 >= n_rows, mean).alias("value")]


def shift_average_of(lab: DataFrame) -> DataFrame:
    cells = chemistry_cells(lab).withColumn("sheet", fold("sheet"))
    return cells.groupBy("site", "sheet", "date", "shift", "header").agg(*gated_mean())


def shift_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gated non-zero mean per site, sheet, date, shift and header."""
    return shift_average_of(_lab(spark, base_dir))


def online_offline_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shift and sampling side: the rounded mean when 80% of rows are
    numeric, else the distinct texts."""
    cells = chemistry_cells(_lab(spark, base_dir)).withColumn("sheet", fold("sheet"))
    tag = F.upper(F.coalesce(F.col("tag_text"), F.lit("")))
    side = F.when(tag.contains("ONLINE") | tag.contains("EML"), F.lit("ON")).otherwise(F.lit("OFF"))
    n_rows = F.count(F.lit(1))
    n_num = F.count("value")
    mean = round_half_away(exact_mean(F.when(F.col("value") != 0, F.col("value"))), 3)
    distinct = F.array_sort(F.collect_set(cell_text("value_num", "value_text")))
    texts = F.when(F.size(distinct) > 0, F.array_join(distinct, " | "))
    enough = n_num * 5 >= n_rows * 4
    return (cells.withColumn("side", side)
            .groupBy("site", "sheet", "date", "shift", "header", "side")
            .agg(F.when(enough, mean).alias("value_num"), F.when(~enough, texts).alias("value_text")))


def shift_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per site, date and shift holding every sheet's averages."""
    avg = shift_average_of(_lab(spark, base_dir))
    code = F.create_map(*[F.lit(x) for kv in CHEMISTRY_SHEETS.items() for x in kv])[F.col("sheet")]
    keyed = (avg.withColumn("k", F.concat(code, F.lit("_"), alnum_lower("header")))
             .groupBy("site", "date", "shift", "k").agg(F.min_by("value", "header").alias("v")))
    return (keyed.groupBy("site", "date", "shift")
            .agg(F.map_from_entries(F.collect_list(F.when(F.col("v").isNotNull(), F.struct("k", "v")))).alias("values"))
            .select("site", "date", "shift", shift_time("date", "shift").alias("date_time"), "values"))


def chemistry_rows(lab: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """The chemistry table before sink rules: gated means per material,
    shift time and field, marker rows removed, ``active`` materials only if given."""
    cells = chemistry_cells(lab, drop_markers=True).withColumn("field", alnum_lower("header"))
    agg = cells.groupBy("site", "material_code", "date", "shift", "field").agg(*gated_mean())
    out = agg.select("site", "material_code", plant_to_utc(shift_time("date", "shift")).alias("date_time"),
                     "field", "value")
    out = out if active is None else only_active(out, active)
    w = Window.partitionBy("site", "material_code", "date_time")
    return out.withColumn("__any", F.max(F.col("value").isNotNull()).over(w)).filter("__any").drop("__any")


def rm_chemistry_load(spark: SparkSession, base_dir: str, lab: DataFrame | None = None) -> DataFrame:
    """Ore, flux, fuel and pellet chemistry per material, shift time and field
    (``lab`` optionally replaces the stored lab readings, e.g. a subset)."""
    rows = chemistry_rows(_lab(spark, base_dir) if lab is None else lab, _active_codes(spark, base_dir))
    return null_non_positive(rows, ["value"])


# Chemistry tables by material category, and the properties each accepts.
ROUTES = {"coke": "fuel_chemistry", "nut_coke": "fuel_chemistry", "pci": "fuel_chemistry",
          "flux": "flux_chemistry", "ore": "ore_chemistry", "pellet": "ore_chemistry"}
ROUTE_PROPERTIES = {
    "fuel_chemistry": ["ash", "fc", "moisture", "vm", "tm"],
    "flux_chemistry": ["cao", "mgo", "sio2", "al2o3", "fe2o3", "loi", "tm", "tio2"],
    "ore_chemistry": ["al2o3", "cao", "fe_t", "k2o", "loi", "mgo", "mno", "na2o", "p", "sio2", "tio2", "tm"],
}


def route_material_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chemistry rows routed to the fuel, flux or ore table by category."""
    rows = rm_chemistry_load(spark, base_dir)
    cats = read_table(spark, base_dir, "materials").select(F.lower("material_code").alias("__k"), "category")
    table = F.create_map(*[F.lit(x) for kv in ROUTES.items() for x in kv])[F.col("category")]
    prop = F.when(F.col("field") == "fet", F.lit("fe_t")).otherwise(F.col("field"))
    allowed = F.create_map(*[x for t, ps in ROUTE_PROPERTIES.items() for x in (F.lit(t), F.array(*map(F.lit, ps)))])
    j = rows.join(cats, F.lower("material_code") == F.col("__k"))
    out = j.select(table.alias("target_table"), "site", "material_code", "date_time", prop.alias("property"),
                   "value")
    return out.filter(F.col("target_table").isNotNull() &
                      F.array_contains(allowed[F.col("target_table")], F.col("property")))


def monthly_chemistry_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile per site, sheet, month and
    header of every non-sieve lab value."""
    lab = _lab(spark, base_dir).filter(~F.upper(trim_all("sheet")).startswith("FINES"))
    cells = current_cells(lab).withColumn("v", lab_number("value_num", "value_text")) \
        .filter(F.col("v").isNotNull())
    month = month_start(sheet_date("date_cell", "date_text"))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (cells.withColumn("month", month).filter(F.col("month").isNotNull())
            .groupBy("site", F.upper(trim_all("sheet")).alias("sheet"), "month", "header")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("site", "sheet", "month", "header", "n", *[F.col("q")[i].alias(n) for i, n in
                                                               enumerate(["p25", "p50", "p75", "p90"])]))


# --- sieve analysis --------------------------------------------------------

def fines_rows(lab: DataFrame) -> DataFrame:
    """Sieve distribution of every material, active or not, before sink rules."""
    parsed = sheet_mapped(lab, FINES_SHEETS, "material_code").withColumns({"shift": shift_letter("shift_text"), "v": lab_number("value_num", "value_text")})
    dated = carried_dates(by_sheet(parsed))
    cells = current_cells(dated.withColumn("date", raw_date(dated)))
    cells = cells.withColumn("size_class", size_class("header")).filter(F.col("size_class").isNotNull())
    per_row = (cells.groupBy(*SHEET_ROW, "material_code", "date", "shift", "size_class")
               .agg(F.min_by("v", F.when(F.col("v").isNotNull(), F.col("col"))).alias("v")))
    w = Window.partitionBy(*SHEET_ROW)
    kept = (per_row.filter(F.col("date").isNotNull() & F.col("shift").isNotNull())
            .withColumn("__any", F.max(F.col("v").isNotNull()).over(w)).filter("__any"))
    agg = (kept.groupBy("site", "material_code", "date", "shift", "size_class")
           .agg(exact_mean(round_half_away("v", 3)).alias("value")))
    return agg.select("site", "material_code", plant_to_utc(shift_time("date", "shift")).alias("date_time"),
                      "size_class", "value")


def fines_analysis_load(spark: SparkSession, base_dir: str, lab: DataFrame | None = None) -> DataFrame:
    """Sieve distribution per material, shift time and size class."""
    rows = fines_rows(_lab(spark, base_dir) if lab is None else lab)
    return null_non_positive(only_active(rows, _active_codes(spark, base_dir)), ["value"])


# --- strength ------------------------------------------------------------------

def strength_rows(lab: DataFrame) -> DataFrame:
    """One row per strength test sheet row, no averaging or filling."""
    mapping = {k: v[0] for k, v in STRENGTH_SHEETS.items()}
    cells = current_cells(sheet_mapped(lab, mapping, "material_code"))
    prop = None
    for sheet, (_, headers, _) in STRENGTH_SHEETS.items():
        for i, h in enumerate(headers, start=1):
            cond = (fold("sheet") == sheet) & (F.upper(trim_all("header")) == h)
            prop = F.when(cond, F.lit(f"property_{i}")) if prop is None else prop.when(cond, F.lit(f"property_{i}"))
    cells = cells.withColumn("prop", prop).withColumn("v", strict_number("value_num", "value_text"))
    rows = cells.groupBy(*SHEET_ROW, "material_code").agg(
        F.max("date_cell").alias("date_cell"), F.max("date_text").alias("date_text"),
        F.max("time_text").alias("time_text"),
        *[F.max(F.when(F.col("prop") == f"property_{i}", F.col("v"))).alias(f"property_{i}") for i in range(1, 5)])
    timed = F.col("material_code") == "sinter_3"
    clock = strict_clock_seconds("time_text")
    d = sheet_date("date_cell", "date_text")
    ts = F.when(timed, F.timestamp_add("SECOND", clock, d.cast("timestamp_ntz"))).otherwise(d.cast("timestamp_ntz"))
    props = [f"property_{i}" for i in range(1, 5)]
    return (rows.withColumn("date_time", ts)
            .filter(F.col("date_time").isNotNull())
            .dropna(how="all", subset=props)
            .select("site", "material_code", "date_time", *props, "workbook", "sheet", "row_no"))


def material_strength_load(spark: SparkSession, base_dir: str, lab: DataFrame | None = None) -> DataFrame:
    """Coke and sinter strength tests in one table, sorted by time."""
    rows = strength_rows(_lab(spark, base_dir) if lab is None else lab)
    return (rows.orderBy("date_time", "material_code", "workbook", "sheet", "row_no")
            .select("site", "material_code", "date_time", "property_1", "property_2", "property_3",
                    "property_4"))


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strength keys that occur more than once."""
    rows = strength_rows(_lab(spark, base_dir))
    return (rows.groupBy("site", "material_code", "date_time").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


# --- dust and ash ----------------------------------------------------------------

def daily_mean(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Null-skipping mean per key and field, zeros included, 4 places."""
    return rows.groupBy(*keys).agg(*[round_half_away(exact_mean(f), 4).alias(f) for f in fields])


def side_by_side_records(cells: DataFrame, block: F.Column, fields: dict[str, str]) -> DataFrame:
    """Split sheet rows holding several materials' column blocks into one
    record per (sheet row, material), fields pivoted with declared names."""
    field = F.create_map(*[F.lit(x) for kv in fields.items() for x in kv])[F.upper(trim_all("header"))]
    c = (cells.withColumn("material_code", block).withColumn("field", field)
         .filter(F.col("material_code").isNotNull() & F.col("field").isNotNull())
         .withColumn("v", strict_number("value_num", "value_text")))
    names = list(dict.fromkeys(fields.values()))
    return c.groupBy(*SHEET_ROW, "material_code").agg(
        F.max("date_cell").alias("date_cell"), F.max("date_text").alias("date_text"),
        *[F.max(F.when(F.col("field") == n, F.col("v"))).alias(n) for n in names])


def dust_basic_records(lab: DataFrame) -> DataFrame:
    cells = current_cells(of_sheets(lab, "dust basic"))
    block = F.create_map(*[F.lit(x) for kv in DUST_BLOCKS.items() for x in kv])[fold("tag_text")]
    return side_by_side_records(cells, block, DUST_BASIC_FIELDS)


def side_by_side_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dust proximate sheet rows split into one record per dust block."""
    return dust_basic_records(_lab(spark, base_dir)).select(
        "site", "workbook", "sheet", "row_no", "material_code", "date_cell", "date_text",
        *DUST_BASIC_FIELDS.values())


def dust_basic_rows(lab: DataFrame) -> DataFrame:
    """Daily proximate analysis of every dust, active or not."""
    fields = list(DUST_BASIC_FIELDS.values())
    recs = dust_basic_records(lab).withColumn("date", sheet_date("date_cell", "date_text"))
    recs = null_negative(recs.filter(F.col("date").isNotNull()), fields).dropna(how="all", subset=fields)
    return daily_mean(recs, ["site", "material_code", "date"], fields)


def dust_basic_load(spark: SparkSession, base_dir: str, lab: DataFrame | None = None) -> DataFrame:
    """Daily proximate analysis of the two dusts."""
    rows = dust_basic_rows(_lab(spark, base_dir) if lab is None else lab)
    return only_active(rows, _active_codes(spark, base_dir)).select("site", "material_code", "date", *DUST_BASIC_FIELDS.values())


def plant_key(tag) -> F.Column:
    """Plant label normalised: upper, alphanumerics only, leading zeros of
    each digit run dropped (BF-02 -> BF2)."""
    a = alnum_upper(tag)
    return F.regexp_replace(a, r"(?<![0-9])0+(?=[0-9])", "")


def plant_filter_of(lab: DataFrame) -> DataFrame:
    return of_dust_plant(sheet_mapped(lab, DUST_CHEMICAL_SHEETS, "material_code"))


def of_dust_plant(cells: DataFrame) -> DataFrame:
    return cells.filter(plant_key("tag_text") == DUST_PLANT)


def plant_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dust oxide cells of furnace 2, however the plant column spells it."""
    return plant_filter_of(_lab(spark, base_dir)).select("workbook", "workbook_mtime", "sheet", "row_no",
                                                         "col", "header")


def dust_chemical_rows(lab: DataFrame) -> DataFrame:
    """Daily oxide analysis of every dust of furnace 2, active or not."""
    sheets = sheet_mapped(lab, DUST_CHEMICAL_SHEETS, "material_code")
    cells = of_dust_plant(current_cells(sheets))  # a later revision may correct the plant
    field = alnum_lower(F.regexp_replace("header", "%", ""))
    c = (cells.withColumn("field", field).filter(F.col("field").isin(DUST_CHEMICAL_FIELDS))
         .withColumn("v", strict_number("value_num", "value_text")))
    recs = c.groupBy(*SHEET_ROW, "material_code").agg(
        F.max("date_cell").alias("date_cell"), F.max("date_text").alias("date_text"),
        *[F.max(F.when(F.col("field") == n, F.col("v"))).alias(n) for n in DUST_CHEMICAL_FIELDS])
    recs = recs.withColumn("date", sheet_date("date_cell", "date_text")).filter(F.col("date").isNotNull())
    recs = null_negative(recs, DUST_CHEMICAL_FIELDS).dropna(how="all", subset=DUST_CHEMICAL_FIELDS)
    return daily_mean(recs, ["site", "material_code", "date"], DUST_CHEMICAL_FIELDS)


def dust_chemical_load(spark: SparkSession, base_dir: str, lab: DataFrame | None = None) -> DataFrame:
    """Daily oxide analysis of the two dusts for furnace 2."""
    rows = dust_chemical_rows(_lab(spark, base_dir) if lab is None else lab)
    return only_active(rows, _active_codes(spark, base_dir)).select("site", "material_code", "date", *DUST_CHEMICAL_FIELDS)


def ash_type(sheet) -> F.Column:
    k = alnum_upper(sheet)
    return (F.when(k.contains("NUTCOKE"), F.lit("nutcoke")).when(k.contains("PCI"), F.lit("pci"))
            .when(k.contains("COKE"), F.lit("coke")))


def ash_field(header) -> F.Column:
    h = F.upper(trim_all(header))
    return (F.when(h.rlike(r"^S IN "), F.lit("s_in_material"))
            .when(h.rlike(r"^P IN "), F.lit("p_in_material"))
            .when(h.rlike(r"^TOTAL ALKALI IN "), F.lit("total_alkali_in_material"))
            .when(h.isin(ASH_SIMPLE), F.lower(h)))


def ash_analysis_load(spark: SparkSession, base_dir: str, lab: DataFrame | None = None) -> DataFrame:
    """Daily ash chemistry of coke, nut coke and coal per material type, from
    the sheets that the materials claim in each date's fiscal-year workbook."""
    lab = (_lab(spark, base_dir) if lab is None else lab).filter(F.col("workbook").contains("ASH LAB"))
    cells = current_cells(lab).withColumn("material_type", ash_type("sheet")) \
        .withColumn("field", ash_field("header")) \
        .filter(F.col("material_type").isNotNull() & F.col("field").isNotNull()) \
        .withColumn("v", strict_number("value_num", "value_text"))
    recs = cells.groupBy(*SHEET_ROW, "material_type").agg(
        F.max("date_cell").alias("date_cell"), F.max("date_text").alias("date_text"),
        *[F.max(F.when(F.col("field") == n, F.col("v"))).alias(n) for n in ASH_FIELDS])
    recs = recs.withColumn("date", sheet_date("date_cell", "date_text", ["dd.MM.yyyy", "dd.MM.yy", "dd-MM-yyyy",
                                                                         "dd/MM/yyyy"]))
    recs = recs.filter(F.col("date").isNotNull()).withColumn("year", fiscal_year("date")) \
        .join(expected_ash_sheets(lab), ["site", "year", "material_type", "workbook", "sheet"], "left_semi")
    recs = null_negative(recs, ASH_FIELDS).dropna(how="all", subset=ASH_FIELDS)
    return daily_mean(recs, ["site", "material_type", "date"], ASH_FIELDS)


# Days after a lab row's date in which the daily service still reads corrections.
LOOKBACK_DAYS = 2


def missed_corrections(lab: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per site, sheet and date, the cells whose value came or changed more than
    ``days`` days late, so that only a backfill brings them in."""
    cell = ["site", "workbook", "sheet", "row_no", "col"]
    text = trim_all("value_text")
    date = sheet_date("date_cell", "date_text", ["dd.MM.yyyy", "dd.MM.yy", "dd-MM-yyyy", "dd/MM/yyyy"])
    c = lab.select(*cell, "workbook_mtime", date.alias("own_date"), F.struct(F.col("value_num").alias("num"), F.when(text != "", text).alias("text")).alias("v"))
    c = c.withColumn("date", F.max_by("own_date", "workbook_mtime").over(Window.partitionBy(*cell))).filter(F.col("date").isNotNull())
    in_time = F.when(F.to_date("workbook_mtime") <= F.date_add("date", days), F.col("workbook_mtime"))
    c = c.groupBy(*cell, "date").agg(F.max("workbook_mtime").alias("revision"), F.max_by("v", "workbook_mtime").alias("last"),
                                     F.max(in_time).isNotNull().alias("known"), F.max_by("v", in_time).alias("seen"))
    missing = ~F.col("known") & (F.col("last.num").isNotNull() | F.col("last.text").isNotNull())
    changed = F.col("known") & ~(F.col("last.num").eqNullSafe(F.col("seen.num")) & F.col("last.text").eqNullSafe(F.col("seen.text")))
    return (c.filter(missing | changed).groupBy("site", F.upper(trim_all("sheet")).alias("sheet"), "date")
            .agg(F.count_if(missing).alias("missing"), F.count_if(changed).alias("changed"), F.max("revision").alias("last_revision")))


def missed_lab_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days and sheets whose lab results came too late for the daily service."""
    return missed_corrections(_lab(spark, base_dir))


# --- sheet resolution -----------------------------------------------------------

# Lab sheet names as configured.
CONFIGURED_SHEETS = ([f"ORE GRADE {c}" for c in "ABCDEFGH"] +
                     ["FLUX DOLO", "FLUX LIME", "Coke Own", "PCI LAB 2", "NUT COKE", "PELLET A", "SINTER",
                      "BF1 SINTER LAB", "FINES COKE", "FINES SINTER", "FINES ORE A", "FINES DOLO", "FINES PELLET",
                      "COKE", "SP2 PRODUCT", "DUST BASIC", "DC DUST", "GAS CLEANING DUST"])


def resolve_sheets(sheets: DataFrame, configured: list[str]) -> DataFrame:
    """Per (workbook, configured name): the sheet equal to it, else the
    smallest sheet equal after folding case and white space."""
    spark = sheets.sparkSession
    conf = spark.createDataFrame([(c,) for c in configured], "configured string") \
        .withColumn("ckey", fold("configured"))
    s = sheets.withColumn("skey", fold("sheet"))
    j = s.join(F.broadcast(conf), F.col("skey") == F.col("ckey"))
    exact = F.col("sheet") == F.col("configured")
    best = j.groupBy("workbook", "configured").agg(
        F.min_by(F.struct("sheet", exact.alias("exact")), F.struct((~exact).alias("e"), F.col("sheet"))).alias("b"))
    return best.select("workbook", "configured", F.col("b.sheet").alias("sheet"), F.col("b.exact").alias("exact"))


def missing_sheets(sheets: DataFrame, resolved: DataFrame, configured: list[str]) -> DataFrame:
    """Configured sheets a workbook lacks, reported as warnings."""
    spark = sheets.sparkSession
    conf = spark.createDataFrame([(c,) for c in configured], "configured string")
    grid = sheets.select("workbook").distinct().crossJoin(F.broadcast(conf))
    return grid.join(resolved, ["workbook", "configured"], "left_anti")


def sheet_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured lab sheet names resolved in every workbook."""
    sheets = _lab(spark, base_dir).select("workbook", "sheet").distinct()
    return resolve_sheets(sheets, CONFIGURED_SHEETS)


# Ash materials in claiming order with their sheet-name patterns.
ASH_PATTERNS = [("coke", "*COKE*"), ("nutcoke", "*NUTCOKE*"), ("pci", "*PCI*")]


def glob_regex(pattern: str) -> str:
    return "^" + "".join(".*" if ch == "*" else "." if ch == "?" else ("\\" + ch if not ch.isalnum() else ch)
                         for ch in pattern) + "$"


def claim_sheets(sheets: DataFrame, patterns=None, keys: tuple[str, ...] = ("workbook",)) -> DataFrame:
    """Each material in turn claims the first unclaimed sheet (in key order)
    matching its pattern; greedy, per workbook, over the sorted sheet list."""
    patterns = patterns or ASH_PATTERNS
    keyed = sheets.withColumn("key", alnum_upper("sheet"))
    per = keyed.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("key", "sheet"))).alias("s"))
    init = F.struct(F.array().cast("array<string>").alias("taken"),
                    F.array().cast("array<struct<material_type:string,sheet:string>>").alias("out"))

    def step(name, regex):
        def f(acc):
            free = F.filter("s", lambda x: x["key"].rlike(regex) & ~F.array_contains(acc["taken"], x["sheet"]))
            pick = F.try_element_at(free, F.lit(1))
            return F.when(pick.isNull(), acc).otherwise(F.struct(
                F.array_append(acc["taken"], pick["sheet"]).alias("taken"),
                F.array_append(acc["out"], F.struct(F.lit(name).alias("material_type"),
                                                    pick["sheet"].alias("sheet"))).alias("out")))
        return f
    acc = init
    for name, pat in patterns:
        acc = step(name, glob_regex(pat))(acc)
    return per.select(*keys, F.explode(acc["out"]).alias("c")).select(*keys, "c.material_type", "c.sheet")


def sheet_by_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ash sheet claimed by each material in every ash workbook."""
    sheets = _lab(spark, base_dir).filter(F.col("workbook").contains("ASH LAB")).select("workbook", "sheet").distinct()
    return claim_sheets(sheets)


# Claims inside the workbook of the expected fiscal year.
EXPECTED_ASH_PATTERNS = [("coke", "*COKE*PROD*"), ("nutcoke", "*NUT*COKE*"), ("pci", "*PCI*")]


def fiscal_year(date) -> F.Column:
    """Year in which the date's fiscal year (April to March) begins."""
    return F.year(F.add_months(date, -3))


def expected_ash_sheets(lab: DataFrame, first: int = 2000, last: int = 2098) -> DataFrame:
    """For each fiscal year, the sheet every ash material claims in the year's workbook.

    The workbook is the last saved one named for the year, else the last saved one
    of the site (``fallback``). Other workbooks are not looked into."""
    sheets = lab.filter(F.col("workbook").contains("ASH LAB")).groupBy("site", "workbook", "sheet").agg(F.max("workbook_mtime").alias("saved"))
    label = F.concat(F.lit("ashlab"), F.lpad((F.col("year") % 100).cast("string"), 2, "0"), F.lpad(((F.col("year") + 1) % 100).cast("string"), 2, "0"))
    books = sheets.groupBy("site", "workbook").agg(F.max("saved").alias("saved")).withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last))))
    books = books.withColumn("named", alnum_lower("workbook").contains(label))
    chosen = books.groupBy("site", "year").agg(F.max(F.struct("named", "saved", "workbook")).alias("b"))
    claims = claim_sheets(sheets, EXPECTED_ASH_PATTERNS, ("site", "workbook"))
    return chosen.select("site", "year", "b.workbook", (~F.col("b.named")).alias("fallback")).join(claims, ["site", "workbook"])


def sheet_by_pattern_expected(spark: SparkSession, base_dir: str, start: str = "2025-04-01", end: str = "2026-06-30") -> DataFrame:
    """Ash sheet of each material and run date in the workbook expected for its fiscal year."""
    first, last = (int(d[:4]) - (d[5:7] < "04") for d in (start, end))
    days = F.sequence(F.greatest(F.make_date("year", F.lit(4), F.lit(1)), F.lit(start).cast("date")),
                      F.least(F.make_date(F.col("year") + 1, F.lit(3), F.lit(31)), F.lit(end).cast("date")))
    return expected_ash_sheets(_lab(spark, base_dir), first, last).select(
        "site", F.explode(days).alias("run_date"), "material_type", "workbook", "sheet", "fallback")
