"""What goes into the furnace, in terms of its chemistry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.calendar import utc_to_plant
from smeltery.operators.asof import asof_join, intervals_by_day, validity_intervals
from smeltery.plans.charge import CHARGE_DAY, charge_days, charge_material_tonnage, daily_burden_consumption
from smeltery.plans.lab import rm_chemistry_load
from smeltery.plans.reports import HOT_METAL_MEASURES, daily_production_load, hot_metal_analysis_load
from smeltery.plans.sinter import MATERIAL, sinter_chemistry_feed
from smeltery.sources.tables import read_table

# Component: its field in the shift chemistry, and in the sinter series.
COMPONENTS = {"fe": ("fet", "fe_t"), "cao": ("cao", "cao"), "sio2": ("sio2", "sio2"), "al2o3": ("al2o3", "al2o3"),
              "mgo": ("mgo", "mgo")}


def analyses(chemistry: DataFrame, sinter: DataFrame) -> DataFrame:
    """Percent of each component per site, material code and plant time of the analysis."""
    other = chemistry.filter(F.col("material_code") != MATERIAL).groupBy("site", F.col("material_code").alias("code"), "date_time").agg(
        *[F.max(F.when(F.col("field") == field, F.col("value"))).alias(c) for c, (field, _) in COMPONENTS.items()])
    own = sinter.select("site", F.col("material_code").alias("code"), "date_time", *[F.col(field).alias(c) for c, (_, field) in COMPONENTS.items()])
    return other.unionByName(own).withColumn("analysed_at", utc_to_plant("date_time")).drop("date_time")


def with_analysis_in_force(tonnage: DataFrame, analysed: DataFrame, last_days: DataFrame | None = None, day: str | None = None) -> DataFrame:
    """Attach to each charged material the latest known value of every component, however old.

    An analysis may lack components, so each one's last value is carried forward
    first. What is in force then changes only at an analysis; these intervals
    are cut into days, and charges meet them by site and day.

    ``last_days`` holds each site's ``last_day`` with charges (default: that of
    ``tonnage``), ``day`` names a column by which, with the site, ``tonnage`` is
    partitioned. With both, charges are computed once and stay where they are."""
    material = ["site", "code"]
    w = Window.partitionBy(*material).orderBy("analysed_at").rowsBetween(Window.unboundedPreceding, 0)
    carried = analysed.select(*material, "analysed_at", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in COMPONENTS])
    if last_days is None:
        last_days = tonnage.groupBy("site").agg(F.to_date(F.max("charge_time")).alias("last_day"))
    days = intervals_by_day(validity_intervals(carried, material, "analysed_at", "analysed_at"), "site", "analysed_at", last_days)
    return asof_join(tonnage, "charge_time", days, "site", "analysed_at", list(COMPONENTS), day, within="code")


def component_balance(charged: DataFrame) -> DataFrame:
    """Tonnes charged, analysed and contained per site, day and component."""
    sums = [F.struct(F.lit(c).alias("component"), F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("tonnes"))), F.lit(0.0)).alias("analysed_mt"),
                     F.coalesce(F.sum(F.col("tonnes") * F.col(c) / 100), F.lit(0.0)).alias("component_mt")) for c in COMPONENTS]
    daily = charged.groupBy("site", F.to_date("charge_time").alias("day")).agg(F.sum("tonnes").alias("charged_mt"), F.array(*sums).alias("sums"))
    return daily.select("site", "day", "charged_mt", F.inline("sums")).select("site", "day", "component", "charged_mt", "analysed_mt", "component_mt")


def burden_chemistry_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Iron and slag-forming oxides charged per site and day, by the analysis in force for each material."""
    analysed = analyses(rm_chemistry_load(spark, base_dir), sinter_chemistry_feed(spark, base_dir))
    last_days = charge_days(read_table(spark, base_dir, "charge_rows")).groupBy("site").agg(F.max("day").alias("last_day"))
    tonnage = charge_material_tonnage(spark, base_dir, ("site", "charge_time", CHARGE_DAY))
    return component_balance(with_analysis_in_force(tonnage, analysed, last_days, CHARGE_DAY))


HOT_METAL_METRIC, SLAG_METRIC = "hot metal production", "slag generation"
# Fuel: its burden columns.
FUELS = {"coke": ["coke_1_mt", "coke_2_mt"], "nut_coke": ["nut_coke_1_mt", "nut_coke_2_mt"], "coal": ["pci_mt"]}


def fuel_rates(consumption: DataFrame, tapped: DataFrame) -> DataFrame:
    """Kilograms of each fuel per tonne of hot metal, per day and over seven calendar days.

    ``consumption`` holds tonnes per site, day and burden column, ``tapped`` the ``hot_metal_mt`` of a site and day.
    Days without charges or without hot metal have no rate and count in no seven-day rate."""
    sums = [F.coalesce(F.sum(F.when(F.col("column_name").isin(columns), F.col("tonnes"))), F.lit(0.0)).alias(fuel) for fuel, columns in FUELS.items()]
    daily = consumption.filter(F.col("day").isNotNull()).groupBy("site", "day").agg(*sums).join(tapped.filter(F.col("hot_metal_mt").isNotNull()), ["site", "day"], "full")
    rates = {f"{fuel}_rate": 1000 * F.col(fuel) / F.col("hot_metal_mt") for fuel in FUELS}
    daily = daily.withColumns(rates).withColumn("fuel_rate", sum(F.col(rate) for rate in rates))
    week = Window.partitionBy("site").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    rated = F.col("fuel_rate").isNotNull()
    fuel, metal = F.sum(F.when(rated, sum(F.col(c) for c in FUELS))).over(week), F.sum(F.when(rated, F.col("hot_metal_mt"))).over(week)
    return daily.select("site", "day", "hot_metal_mt", *rates, "fuel_rate", (1000 * fuel / metal).alias("fuel_rate_7d"))


def _tapped(production: DataFrame) -> DataFrame:
    """Tonnes of hot metal and slag per site and plant day."""
    metrics = {"hot_metal_mt": HOT_METAL_METRIC, "slag_mt": SLAG_METRIC}
    return production.filter(F.col("metric").isin(list(metrics.values()))).groupBy("site", F.to_date(utc_to_plant("date_time")).alias("day")).agg(
        *[F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(c) for c, metric in metrics.items()])


def fuel_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel charged per tonne of hot metal, the main efficiency figure of a blast furnace."""
    return fuel_rates(daily_burden_consumption(spark, base_dir), _tapped(daily_production_load(spark, base_dir)).drop("slag_mt"))


def tapped_components(tapped: DataFrame, casts: DataFrame) -> DataFrame:
    """Tonnes of each component that left the furnace per site and day, by the mean analysis of the day's casts.

    Iron is what the other elements leave of the hot metal; the oxides are those of the slag."""
    means = casts.groupBy("site", F.to_date("date_time").alias("day")).agg(*[F.mean(c).alias(c) for c in HOT_METAL_MEASURES])
    elements = [c for c in HOT_METAL_MEASURES if c.startswith("chem_pct_")]
    others = F.when(F.coalesce(*elements).isNotNull(), sum(F.coalesce(c, F.lit(0.0)) for c in elements))
    amounts = {c: F.col("slag_mt") * F.col(f"slag_pct_{c}") / 100 for c in COMPONENTS if c != "fe"} | {"fe": F.col("hot_metal_mt") * (100 - others) / 100}
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("component"), amount.alias("tapped_mt")) for c, amount in amounts.items()]))
    return tapped.join(means, ["site", "day"]).select("site", "day", rows).filter(F.col("tapped_mt").isNotNull())


def mass_balance(charged: DataFrame, tapped: DataFrame) -> DataFrame:
    """Components charged (see `component_balance`) beside those tapped; a day with only one of them has no gap."""
    known = charged.select("site", "day", "component", F.when(F.col("analysed_mt") != 0, F.col("component_mt")).alias("charged_mt"),
                           F.try_divide("analysed_mt", "charged_mt").alias("analysed_share"))
    both = known.join(tapped, ["site", "day", "component"], "full").filter(F.coalesce("charged_mt", "tapped_mt").isNotNull())
    return both.select("site", "day", "component", "charged_mt", "analysed_share", "tapped_mt", (F.col("charged_mt") - F.col("tapped_mt")).alias("gap_mt"))


def furnace_mass_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Iron and slag-forming oxides charged and tapped, to expose weighing and laboratory errors."""
    tapped = tapped_components(_tapped(daily_production_load(spark, base_dir)), hot_metal_analysis_load(spark, base_dir))
    return mass_balance(burden_chemistry_input(spark, base_dir), tapped)
