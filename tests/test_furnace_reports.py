"""Fuel rates, mass balance, metric points and skipped materials on made-up rows and against the loads themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smeltery.plans import lab, reports, sinks, skipped
from smeltery.plans.metallurgy import fuel_rates, mass_balance, tapped_components
from smeltery.session import fresh_dir

DAY = [dt.date(2026, 5, d) for d in range(1, 32)]


def test_fuel_rates(spark):
    """Made-up days: one without hot metal, one without charges, a gap of more than a week, and charges without fuel."""
    charged = {1: (100.0, 20.0, 30.0), 2: (50.0, 0.0, 10.0), 3: (80.0, 5.0, 0.0), 12: (0.0, 0.0, 0.0)}
    metal = {1: 300.0, 3: 200.0, 4: 500.0, 12: 100.0}
    rows = [("s", DAY[d], c, t) for d, ts in charged.items() for c, t in zip(["coke_2_mt", "nut_coke_1_mt", "pci_mt"], ts)]
    rows += [("s", DAY[d], "ore_1_mt", 900.0) for d in charged]
    found = fuel_rates(spark.createDataFrame(rows, "site string, day date, column_name string, tonnes double"),
                       spark.createDataFrame([("s", DAY[d], m) for d, m in metal.items()] + [("s", DAY[20], None)], "site string, day date, hot_metal_mt double"))
    by_day = {r.day.day - 1: r for r in found.collect()}
    assert set(by_day) == {1, 2, 3, 4, 12}
    for d, r in by_day.items():
        rated = [x for x in range(d - 6, d + 1) if x in charged and x in metal]
        want = [1000 * t / metal[d] for t in charged[d]] if d in rated else [None] * 3
        assert [r.coke_rate, r.nut_coke_rate, r.coal_rate] == pytest.approx(want)
        assert r.fuel_rate == (pytest.approx(sum(want)) if d in rated else None)
        assert r.fuel_rate_7d == (pytest.approx(1000 * sum(sum(charged[x]) for x in rated) / sum(metal[x] for x in rated)) if rated else None)


def test_mass_balance(spark):
    """Made-up casts: the mean of the values there are; hot metal without any element has no iron."""
    tapped = spark.createDataFrame([("s", DAY[0], 200.0, 50.0), ("s", DAY[1], 100.0, None)], "site string, day date, hot_metal_mt double, slag_mt double")
    casts = spark.createDataFrame([(dt.datetime(2026, 5, 1, 3), 4.0, 40.0), (dt.datetime(2026, 5, 1, 9), 5.0, None), (dt.datetime(2026, 5, 2), None, 30.0)],
                                  "date_time timestamp_ntz, chem_pct_c double, slag_pct_cao double").withColumn("site", F.lit("s"))
    casts = casts.select("*", *[F.lit(None).cast("double").alias(c) for c in reports.HOT_METAL_MEASURES if c not in casts.columns])
    charged = spark.createDataFrame([("s", DAY[0], "cao", 60.0, 30.0, 21.0), ("s", DAY[0], "mgo", 60.0, 0.0, 0.0), ("s", DAY[1], "fe", 0.0, 0.0, 0.0)],
                                    "site string, day date, component string, charged_mt double, analysed_mt double, component_mt double")
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in mass_balance(charged, tapped_components(tapped, casts)).collect()}
    assert found == {(DAY[0], "cao"): (21.0, 0.5, 20.0, 1.0), (DAY[0], "fe"): (None, None, pytest.approx(191.0), None)}


def test_plant_points(spark, data_dir):
    out = fresh_dir(spark, "test-points")
    points = sinks.plant_metric_points(spark, data_dir, out)
    assert spark.read.text(f"{out}/points").count() == points.count() > 0
    assert points.filter(F.exists(F.map_values("fields"), F.isnull) | F.exists(F.map_values("tags"), F.isnull)).isEmpty()
    written = {(r.measurement, r.field): r.n for r in points.select("measurement", F.explode("fields").alias("field", "v")).groupBy("measurement", "field").agg(F.count("v").alias("n")).collect()}
    counts = spark.read.parquet(f"{out}/counts").filter("written > 0").collect()
    assert {(r.measurement, r.field): r.written for r in counts} == written
    production = reports.daily_production_load(spark, data_dir).select("site", "date_time").distinct()
    assert points.filter("measurement = 'dpr_data'").count() == production.count()
    dust = lab.dust_basic_load(spark, data_dir)
    assert points.filter("measurement = 'dust_basic_analysis'").count() == dust.count()


def test_skipped_materials(spark, data_dir):
    """With some codes set inactive or removed from the master, skipped and loaded rows together are all rows."""
    readings = spark.read.parquet(f"{data_dir}/lab_readings.parquet")
    materials = spark.read.parquet(f"{data_dir}/materials.parquet")
    master = materials.filter("lower(material_code) != 'dust_1'").withColumn("is_active", F.when(F.lower("material_code") == "coke_1", False))
    rows = {"fines_analysis_load": lab.fines_rows(readings), "dust_basic_load": lab.dust_basic_rows(readings)}
    for load, every in rows.items():
        counts = every.groupBy("site", "material_code").agg(F.count(F.lit(1)).alias("rows")).withColumn("load", F.lit(load))
        found = {(r.site, r.material_code): (r.reason, r.rows) for r in skipped.not_active(counts, master).collect()}
        code, reason = ("coke_1", "inactive") if load == "fines_analysis_load" else ("dust_1", "unknown")
        want = every.filter(F.col("material_code") == code).groupBy("site").count().collect()
        assert want and found == {(r.site, code): (reason, r["count"]) for r in want}


def test_skipped_stock_is_not_in_the_load(spark, data_dir):
    found = skipped.skipped_materials_report(spark, data_dir).filter("load = 'material_stock_load'")
    loaded = reports.material_stock_load(spark, data_dir).select("site", F.lower("material_code").alias("code")).distinct()
    assert found.select("site", F.lower("material_code").alias("code")).intersect(loaded).isEmpty()


def moved(frame):
    """Names of the columns in each group of rows that is dealt out by a given number of parts."""
    plan, found = frame._jdf.queryExecution().optimizedPlan(), []

    def walk(node):
        if node.nodeName() == "RepartitionByExpression":
            found.append({node.output().apply(i).name() for i in range(node.output().size())})
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    walk(plan)
    return found


def test_chemistry_moves_only_what_is_read_from_texts(spark, data_dir):
    cells, = moved(lab.chemistry_rows(spark.read.parquet(f"{data_dir}/lab_readings.parquet")))
    assert "value" in cells and not cells & {"value_text", "date_text", "shift_text", "time_text", "tag_text"}


def test_sieve_cells_are_moved_twice(spark, data_dir):
    """To their revision's sheet, where dates are carried down, and to their sheet row."""
    found = moved(lab.fines_rows(spark.read.parquet(f"{data_dir}/lab_readings.parquet")))
    assert len(found) == 2 and not any("value_text" in cells for cells in found)
