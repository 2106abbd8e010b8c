from smeltery.functions.text import lab_number, strict_number
from smeltery.plans.lab import plant_key, size_class


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_numbers(spark):
    # Cell texts here and below are made up for the tests.
    rows = [(None, "54.4000"), (None, "12.5%"), (None, "1,234.5"), (None, " 7.1 "), (None, "STOP"),
            (None, "N/A"), (3.0, "x"), (None, "inf"), (None, "-.5"), (None, "nan"), (None, "1e3"),
            (None, " 8.5\t")]
    schema = "n double, t string"
    assert one(spark, rows, schema, strict_number("n", "t")) == [
        54.4, None, None, 7.1, None, None, 3.0, None, -0.5, None, 1000.0, 8.5]
    assert one(spark, rows, schema, lab_number("n", "t")) == [
        54.4, 12.5, 1234.5, 7.1, None, None, 3.0, None, -0.5, None, 1000.0, 8.5]


def test_size_classes(spark):
    heads = ["+10MM", "BELOW 5", "-10+5", "-100 MESH", "+7", "–6MM", "PLUS 16", "+ 25 MM", "REMARKS", "-5MM"]
    got = one(spark, [(h,) for h in heads], "h string", size_class("h"))
    assert got == ["plus_10mm", "minus_5mm", "plus_5mm", None, None, "minus_6mm", "plus_16mm", "plus_25mm",
                   None, "minus_5mm"]


def test_plant_key(spark):
    tags = ["BF-02", "BF2", "bf 2", "BF-2 ", "BF-1", "BF-01", "BF3", None]
    got = one(spark, [(t,) for t in tags], "t string", plant_key("t") == "BF2")
    assert got == [True, True, True, True, False, False, False, None]
