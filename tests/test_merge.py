import pytest
from pyspark.sql import functions as F

from smeltery.operators import merge

# Tables in these tests are made up for the test.
SCHEMA = "k string, a bigint, b double, c double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_update_insert_overwrites_with_null_and_keeps_other_columns(spark):
    t = spark.createDataFrame([("x", 1, 1.0, 1.0), ("y", 2, 2.0, 2.0)], SCHEMA)
    c = spark.createDataFrame([("x", None, 9.0, 1), ("x", 5, 8.0, 2), ("z", 3, 3.0, 1)],
                              "k string, a bigint, b double, seq int")
    out = merge.upsert_update_insert(t, c, ["k"], ["seq"])
    assert rows(out) == [("x", 5, 8.0, 1.0), ("y", 2, 2.0, 2.0), ("z", 3, 3.0, None)]
    again = merge.upsert_update_insert(out, c, ["k"], ["seq"])
    assert rows(again) == rows(out)


def test_delete_insert_and_delete_keys(spark):
    t = spark.createDataFrame([("x", 1, 1.0, 1.0), ("y", 2, 2.0, 2.0)], SCHEMA)
    c = spark.createDataFrame([("x", 7, 7.0), ("x", 8, 8.0), (None, 9, 9.0)], "k string, a bigint, b double")
    out = merge.upsert_delete_insert(t, c, ["k"])
    assert rows(out) == [("x", 7, 7.0, None), ("x", 8, 8.0, None), ("y", 2, 2.0, 2.0), (None, 9, 9.0, None)]
    once = merge.delete_keys(t, c, ["k"])
    assert rows(once) == [("y", 2, 2.0, 2.0)]
    assert rows(merge.delete_keys(once, c, ["k"])) == rows(once)


def test_on_conflict_rejects_repeated_keys_and_inserts_absent_keys(spark):
    t = spark.createDataFrame([("x", 1, 1.0, 1.0)], SCHEMA)
    dup = spark.createDataFrame([("y", 1), ("y", 2)], "k string, a bigint")
    with pytest.raises(ValueError):
        merge.upsert_on_conflict(t, dup, ["k"])
    keys = spark.createDataFrame([("x",), ("z",)], "k string")
    out = merge.upsert_on_conflict(t, keys, ["k"])
    assert rows(out) == [("x", 1, 1.0, 1.0), ("z", None, None, None)]


def test_prepare_payload_order(spark):
    # An all-zero row survives the empty-payload rule and then has NULL measures.
    df = spark.createDataFrame([("s", "2026-01-01 06:00:00", 0, 0.0), ("s", None, 1, 1.0),
                                ("s", "2026-01-01 07:00:00", None, None)],
                               "site string, t string, n bigint, w double") \
        .withColumn("t", F.col("t").cast("timestamp_ntz"))
    out = merge.prepare_payload(df, ["site", "t"], ["n", "w"], ["w"], plant_time="t").collect()
    assert len(out) == 1 and out[0].n == 0 and out[0].w is None
    assert str(out[0].date_time) == "2026-01-01 00:30:00"
