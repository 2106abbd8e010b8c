"""Charge burden: which materials, in what tonnage, went into each charge.

Charge report rows give the weight drawn from each of 19 hoppers; the hopper
history says which material each hopper held at any moment. The load keeps
the last received line per charge, attaches the snapshot in force (backward
as-of join), maps each hopper's code to one of 26 burden columns and sums the
tonnes. Related views give the long form per code, unmapped codes, daily
consumption and weight distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.calendar import plant_to_utc, month_start
from smeltery.operators.asof import asof_join, intervals_by_day, validity_intervals
from smeltery.operators.burden import (BURDEN_COLUMNS, WEIGHT_COLUMNS, clean_codes, column_for_code,
                                       tonnes_by_code, with_burden)
from smeltery.operators.dedup import keep_last
from smeltery.operators.joins import master_keys
from smeltery.operators.merge import null_non_positive
from smeltery.sources.tables import read_table


# --- DataFrame-level steps -------------------------------------------------

def snapshot_intervals(history: DataFrame) -> DataFrame:
    """Each hopper snapshot with ``valid_to`` and its cleaned ``codes``."""
    iv = validity_intervals(history, "site", "valid_from", "snapshot_id")
    return iv.select("snapshot_id", "site", "valid_from", "valid_to",
                     clean_codes(F.col("hopper_codes")).alias("codes"))


def charge_days(charges: DataFrame) -> DataFrame:
    """Distinct (site, plant day) with at least one timed charge line."""
    return (charges.filter(F.col("charge_time").isNotNull())
            .select("site", F.to_date("charge_time").alias("day")).distinct())


def snapshot_days(history: DataFrame, charges: DataFrame) -> DataFrame:
    """Snapshots per (site, day): those taken that day plus the one carried in
    at midnight; open intervals run to the site's last charge day."""
    horizon = charge_days(charges).groupBy("site").agg(F.max("day").alias("last_day"))
    return intervals_by_day(snapshot_intervals(history), "site", "valid_from", horizon)


def latest_charges(charge_rows: DataFrame) -> DataFrame:
    """Timed charge lines, one per (site, charge_time): the greatest row_id."""
    return keep_last(charge_rows.filter(F.col("charge_time").isNotNull()),
                     ["site", "charge_time"], ["row_id"])


def with_snapshot(charges: DataFrame, history: DataFrame, horizon_rows: DataFrame | None = None) -> DataFrame:
    """Attach ``snapshot_id`` and ``codes`` of the snapshot in force.

    ``horizon_rows`` (default ``charges``) bound the open last interval of
    each site by its last charge day; passing the raw rows keeps that small
    aggregate off the deduplicated branch."""
    days = snapshot_days(history, charges if horizon_rows is None else horizon_rows)
    return asof_join(charges, "charge_time", days, "site", "valid_from", ["snapshot_id", "codes"])


CHARGE_DAY = "__charge_day"


def latest_with_snapshot(charge_rows: DataFrame, history: DataFrame) -> DataFrame:
    """`latest_charges` with the snapshot in force and the plant day (`CHARGE_DAY`).

    Lines are dealt out by site and plant day once. All steps work within a
    day, so the wide lines are not moved again for the join."""
    day = CHARGE_DAY
    timed = charge_rows.filter(F.col("charge_time").isNotNull()).withColumn(day, F.to_date("charge_time"))
    last = keep_last(timed.repartition("site", day), ["site", day, "charge_time"], ["row_id"])
    return asof_join(last, "charge_time", snapshot_days(history, charge_rows), "site", "valid_from", ["snapshot_id", "codes"], day)


def burden_rows(charge_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicated charges with the 26 burden columns, before sink rules."""
    return with_burden(latest_with_snapshot(charge_rows, history).drop(CHARGE_DAY))


def burden_table(rows: DataFrame) -> DataFrame:
    """The charge table's rows: UTC time, identifiers and tonnages, with
    non-positive tonnages NULL."""
    out = rows.select("site", plant_to_utc("charge_time").alias("date_time"), "charge_no",
                      F.col("source_row").alias("source_row_number"), *BURDEN_COLUMNS)
    return null_non_positive(out, BURDEN_COLUMNS)


def unmatched_charges(rows: DataFrame) -> DataFrame:
    """Charges that came before their site's first snapshot."""
    return rows.filter(F.col("snapshot_id").isNull()).select("site", "charge_time", "row_id", "report_file")


def unmapped_codes(rows: DataFrame) -> DataFrame:
    """(site, code) with weight but no burden column: charges and tonnes."""
    long = tonnes_by_code(rows)
    return (long.filter(column_for_code(F.col("code")).isNull())
            .groupBy("site", "code")
            .agg(F.count(F.lit(1)).alias("charges"), F.sum("tonnes").alias("tonnes")))


# --- jobs over stored tables ----------------------------------------------

def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "charge_rows"), read_table(spark, base_dir, "hopper_history"))


def hopper_snapshot_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval and cleaned codes of every hopper snapshot."""
    return snapshot_intervals(read_table(spark, base_dir, "hopper_history"))


def snapshots_for_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and charge day, the snapshots inside the day plus the one
    carried in from before it."""
    charges, history = _tables(spark, base_dir)
    days = snapshot_days(history, charges)
    return (days.join(charge_days(charges), ["site", "day"], "left_semi")
            .select("site", "day", "snapshot_id", "valid_from"))


def charge_snapshot_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every charge line with the snapshot in force at its time."""
    charges, history = _tables(spark, base_dir)
    lines = charges.select("row_id", "site", "charge_time")
    return with_snapshot(lines, history).select("row_id", "site", "charge_time", "snapshot_id")


def charge_burden_load(spark: SparkSession, base_dir: str, charge_rows: DataFrame | None = None) -> DataFrame:
    """Tonnes per burden column for every charge (the charge table);
    ``charge_rows`` optionally replaces the stored rows, e.g. a subset."""
    charges, history = _tables(spark, base_dir)
    charges = charges if charge_rows is None else charge_rows
    return burden_table(burden_rows(charges, history))


def charge_material_tonnage(spark: SparkSession, base_dir: str, keys: tuple[str, ...] = ("site", "charge_time")) -> DataFrame:
    """Tonnes per charge and material code, codes not renamed. With `CHARGE_DAY`
    among the ``keys``, steps per site and day find the rows dealt out already."""
    charges, history = _tables(spark, base_dir)
    return tonnes_by_code(latest_with_snapshot(charges, history), keys=keys)


def unmapped_charge_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes that carried weight but feed no burden column."""
    charges, history = _tables(spark, base_dir)
    return unmapped_codes(latest_with_snapshot(charges, history))


def daily_burden_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily tonnes charged per site and burden column, with charge counts."""
    charges, history = _tables(spark, base_dir)
    return daily_consumption(burden_rows(charges, history))


def daily_consumption(rows: DataFrame) -> DataFrame:
    """Per (site, day, burden column): tonnes summed and charges counted."""
    daily = (rows.groupBy("site", F.to_date("charge_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("charges"), *[F.sum(c).alias(c) for c in BURDEN_COLUMNS]))
    return (daily.unpivot(["site", "day", "charges"], BURDEN_COLUMNS, "column_name", "tonnes")
            .select("site", "day", "column_name", "tonnes", "charges"))


def charge_weight_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of charge weight per site and
    month, with the exact maximum."""
    charges = latest_charges(read_table(spark, base_dir, "charge_rows"))
    weight = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in WEIGHT_COLUMNS) / 1000.0
    q = F.percentile_approx("w", [0.5, 0.99], accuracy)
    return (charges.select("site", month_start(F.to_date("charge_time")).alias("month"), weight.alias("w"))
            .groupBy("site", "month")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("w").alias("max_weight"))
            .select("site", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"),
                    "max_weight"))


def keep_last_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last received line per (site, charge_time)."""
    return latest_charges(read_table(spark, base_dir, "charge_rows")).select(
        "row_id", "site", "charge_time", "charge_no", "report_file", "source_row")


def duplicate_charge_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charges received as more than one line, and whether the copies agree."""
    rows = read_table(spark, base_dir, "charge_rows").filter(F.col("charge_time").isNotNull())
    weights = F.struct(*WEIGHT_COLUMNS)
    return (rows.groupBy("site", "charge_time")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("report_file").alias("files"),
                 F.min(weights).alias("lo"), F.max(weights).alias("hi"))
            .filter(F.col("lines") > 1)
            .select("site", "charge_time", "lines", "files",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("same_weights")))


# --- master data ----------------------------------------------------------

def active_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material codes that count as active (NULL flag counts as active)."""
    m = read_table(spark, base_dir, "materials")
    return (m.filter(F.col("material_code").isNotNull() & F.coalesce(F.col("is_active"), F.lit(True)))
            .select("material_code", "material_name", "category"))


def snapshot_codes(history: DataFrame) -> DataFrame:
    """(snapshot_id, site, hopper, code) for every non-empty hopper entry."""
    return (history.select("snapshot_id", "site", F.posexplode(clean_codes(F.col("hopper_codes"))))
            .filter(F.col("col").isNotNull())
            .select("snapshot_id", "site", (F.col("pos") + 1).alias("hopper"), F.col("col").alias("code")))


def material_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hopper code of every snapshot named from the active master."""
    codes = snapshot_codes(read_table(spark, base_dir, "hopper_history"))
    names = master_keys(read_table(spark, base_dir, "materials")).filter("active").select(F.col("key").alias("code"), "name")
    return (codes.join(names, "code", "left")
            .select("snapshot_id", "hopper", "code", F.coalesce("name", "code").alias("material_name")))


def known_material_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes used per site, split into active, inactive and unknown."""
    codes = snapshot_codes(read_table(spark, base_dir, "hopper_history"))
    keys = master_keys(read_table(spark, base_dir, "materials")).select(F.col("key").alias("code"), "active")
    used = codes.groupBy("site", "code").agg(F.count_distinct("snapshot_id").alias("snapshots"))
    status = (F.when(F.col("active").isNull(), F.lit("unknown"))
              .when(F.col("active"), F.lit("active")).otherwise(F.lit("inactive")))
    return used.join(keys, "code", "left").select("site", "code", status.alias("status"), "snapshots")


def unknown_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct hopper codes the master does not know at all."""
    codes = snapshot_codes(read_table(spark, base_dir, "hopper_history")).select("code").distinct()
    keys = master_keys(read_table(spark, base_dir, "materials")).select(F.col("key").alias("code"))
    return codes.join(keys, "code", "left_anti")
