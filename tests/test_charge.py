import datetime as dt

from pyspark.sql import functions as F

from smeltery.plans import charge, charge_oracle
from smeltery.schemas import CHARGE_ROWS, HOPPER_HISTORY
from tests.compare import assert_same


def charge_row(row_id, site, t, weights, report="R 1_1_2026 0000.xlsx", source_row=1, charge_no=1):
    w = [None] * 19
    for i, v in weights.items():
        w[i - 1] = v
    return (row_id, site, report, source_row, t, charge_no, *w)


def test_overrides_sum_into_one_column(spark):
    # Charge line and hopper snapshot made up for the test.
    # Two hoppers whose codes both map to coke_1_mt: 1475 kg + 2358 kg.
    t = dt.datetime(2026, 9, 21, 0, 7, 35, 887000)
    rows = spark.createDataFrame([charge_row(1, "s1", t, {1: 1475.0, 10: 2358.0})], CHARGE_ROWS)
    codes = ["ONLINE"] + [None] * 8 + [" coke_online\t"] + [None] * 9
    hist = spark.createDataFrame([(1, "s1", dt.datetime(2026, 9, 1), codes, None)], HOPPER_HISTORY)
    out = charge.burden_rows(rows, hist).collect()[0]
    assert round(out.coke_1_mt, 6) == 3.833
    assert out.coke_2_mt == 0.0


def test_asof_ties_empty_hoppers_and_early_charges(spark):
    # Snapshots and charges made up for the test.
    t0 = dt.datetime(2026, 1, 1, 6)
    hist = spark.createDataFrame([
        (10, "s1", t0, ["ore_1"] + [None] * 18, None),
        (11, "s1", t0, ["ore_2"] + [None] * 18, None),          # same time, later id wins
        (12, "s1", dt.datetime(2026, 1, 3, 0), [None] * 19, None),  # empty hopper is not filled
    ], HOPPER_HISTORY)
    rows = spark.createDataFrame([
        charge_row(1, "s1", dt.datetime(2026, 1, 1, 5), {1: 1000.0}),    # before the first snapshot
        charge_row(2, "s1", t0, {1: 2000.0}),                             # inclusive at the snapshot time
        charge_row(3, "s1", dt.datetime(2026, 1, 2, 23, 59), {1: 3000.0}),  # carried across midnight
        charge_row(4, "s1", dt.datetime(2026, 1, 3, 0), {1: 4000.0}),
        charge_row(5, "s1", None, {1: 5000.0}),
    ], CHARGE_ROWS)
    got = {r.row_id: r.snapshot_id for r in charge.with_snapshot(rows, hist).collect()}
    assert got == {1: None, 2: 11, 3: 11, 4: 12, 5: None}
    burden = {r.source_row: r for r in charge.burden_rows(rows.withColumn("source_row", F.col("row_id")), hist)
              .collect()}
    assert burden[1].ore_2_mt == 0.0 and burden[2].ore_2_mt == 2.0 and burden[4].ore_2_mt == 0.0


def test_last_line_wins(spark):
    # Two copies of one charge, made up for the test.
    t = dt.datetime(2026, 1, 1, 8)
    rows = spark.createDataFrame([charge_row(1, "s1", t, {1: 1.0}, charge_no=1),
                                  charge_row(2, "s1", t, {1: 2.0}, charge_no=7)], CHARGE_ROWS)
    out = charge.latest_charges(rows).collect()
    assert [(r.row_id, r.charge_no) for r in out] == [(2, 7)]


def test_tonnage_law(spark, data_dir):
    rows = charge.latest_charges(spark.read.parquet(f"{data_dir}/charge_rows.parquet"))
    hist = spark.read.parquet(f"{data_dir}/hopper_history.parquet")
    joined = charge.with_snapshot(rows, hist)
    long = charge.tonnes_by_code(joined).groupBy("site", "charge_time").agg(F.sum("tonnes").alias("t"))
    coded = F.aggregate(F.zip_with("codes", F.array(*[F.col(f"hopper_{i}_act") for i in range(1, 20)]),
                                   lambda c, w: F.when(c.isNotNull(), F.coalesce(w, F.lit(0.0))).otherwise(0.0)),
                        F.lit(0.0), lambda a, x: a + x) / 1000.0
    want = joined.select("site", "charge_time", coded.alias("w")).filter(F.col("w") != 0)
    diff = want.join(long, ["site", "charge_time"], "left").filter(
        F.col("t").isNull() | (F.abs(F.col("t") - F.col("w")) > 1e-6))
    assert diff.count() == 0


def test_against_reference_sql(spark, data_dir):
    cases = {
        "charge_burden_load": charge_oracle.CHARGE_BURDEN_LOAD_SQL,
        "charge_snapshot_asof": charge_oracle.CHARGE_SNAPSHOT_ASOF_SQL,
        "daily_burden_consumption": charge_oracle.DAILY_BURDEN_CONSUMPTION_SQL,
        "keep_last_per_key": charge_oracle.KEEP_LAST_PER_KEY_SQL,
        "duplicate_charge_lines": charge_oracle.DUPLICATE_CHARGE_LINES_SQL,
        "active_materials": charge_oracle.ACTIVE_MATERIALS_SQL,
        "unknown_codes": charge_oracle.UNKNOWN_CODES_SQL,
        "charge_material_tonnage": charge_oracle.CHARGE_MATERIAL_TONNAGE_SQL,
        "unmapped_charge_materials": charge_oracle.UNMAPPED_CHARGE_MATERIALS_SQL,
        "hopper_snapshot_intervals": charge_oracle.HOPPER_SNAPSHOT_INTERVALS_SQL,
        "snapshots_for_day": charge_oracle.SNAPSHOTS_FOR_DAY_SQL,
        "material_name_lookup": charge_oracle.MATERIAL_NAME_LOOKUP_SQL,
        "known_material_filter": charge_oracle.KNOWN_MATERIAL_FILTER_SQL,
    }
    for name, sql in cases.items():
        assert_same(getattr(charge, name)(spark, data_dir), data_dir, sql)


def test_odd_rows(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(charge.charge_burden_load(spark, odd), odd, charge_oracle.CHARGE_BURDEN_LOAD_SQL)


def test_charge_lines_are_moved_once(spark, tmp_path):
    # without broadcasts, as with many snapshots: keeping the last line, the join and the sums share one shuffle of the weights
    data_dir, t = str(tmp_path), dt.datetime(2026, 9, 21, 8)
    spark.createDataFrame([charge_row(1, "s1", t, {1: 1475.0})], CHARGE_ROWS).write.parquet(f"{data_dir}/charge_rows.parquet")
    spark.createDataFrame([(1, "s1", t, ["ore_1"] * 19, None)], HOPPER_HISTORY).write.parquet(f"{data_dir}/hopper_history.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query in (charge.charge_material_tonnage, charge.charge_burden_load):
            plan = query(spark, data_dir)._jdf.queryExecution().executedPlan()
            moved = [node.output().toString() for node in _nodes(plan) if node.nodeName() == "Exchange"]
            assert len([columns for columns in moved if "hopper_1_act" in columns]) == 1
            assert not [columns for columns in moved if "code#" in columns or "sum#" in columns]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _nodes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    found, children = [plan], plan.children()
    for i in range(children.size()):
        found += _nodes(children.apply(i))
    return found
