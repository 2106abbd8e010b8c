"""The stock load on made-up sheets, and its change log against the load at every revision."""

import datetime as dt
import re
from smeltery.plans.reports import material_stock_load
from smeltery.plans.stock import stock_change_log, stock_changes, stored_stock, update_stock_table
from smeltery.schemas import TABLES
from smeltery.session import fresh_dir
from smeltery.sources.tables import read_table

SAVED = [dt.datetime(2026, 5, d) for d in (2, 3, 4)]


def sheet(spark, revisions):
    """Cells of a made-up bulk stock sheet; each revision lists labels with their stock."""
    cells = []
    for saved, lines in zip(SAVED, revisions):
        grid = {(5, 2): "PARTICULARS ", (5, 4): " Physical  Stock"}
        for row, (label, stock) in enumerate(lines, start=6):
            grid |= {(row, 2): label, (row, 4): stock}
        for (row, col), value in grid.items():
            if value is not None:
                text, num = (value, None) if isinstance(value, str) else (None, float(value))
                cells.append(("s", "BULK STOCK MAY'26.xlsx", saved, "01.05", 0, row, col, "text" if text else "number", text, num, None))
    return spark.createDataFrame(cells, TABLES["sheet_cells"])


def master(spark):
    return spark.createDataFrame([("mill_scale", None, "other", True), ("Coke_1", None, "coke", None), ("pci", None, "pci", False), ("ore_2", None, "ore", True)],
                                 TABLES["materials"])


def test_codes_of_made_up_stock(spark, tmp_path):
    """Mill scale has no database code and is found by its key; inactive materials and rows below the sinter plant are left out."""
    lines = [("Mill scale", 12.5), ("COKE (own)", 3), ("Coke, own", 4), ("PCI coal", 9), ("ORE LOT B - fines", -1), ("Dolomite", 5), ("Sinter Plant", None), ("Mill scale", 99)]
    master(spark).write.parquet(f"{tmp_path}/materials.parquet")
    found = material_stock_load(spark, str(tmp_path), cells=sheet(spark, [lines])).collect()
    day = dt.datetime(2026, 5, 1)
    assert sorted(map(tuple, found)) == [("s", "Coke_1", day, 7.0), ("s", "mill_scale", day, 12.5), ("s", "ore_2", day, None)]


def test_changes_of_made_up_revisions(spark):
    cells = sheet(spark, [[("Mill scale", 1), ("Coke own", 2)], [("Mill scale", 1), ("Coke own", 0)], [("Coke own", 5)]])
    found = {(r.as_of, r.material_code): (r.action, r.old_stock_mt, r.new_stock_mt) for r in stock_changes(cells, master(spark)).collect()}
    first, second, third = SAVED
    assert found == {(first, "mill_scale"): ("insert", None, 1.0), (first, "Coke_1"): ("insert", None, 2.0), (second, "Coke_1"): ("update", 2.0, None),
                     (third, "Coke_1"): ("update", None, 5.0), (third, "mill_scale"): ("delete", 1.0, None)}


def test_log_equals_the_load_after_every_revision(spark, data_dir):
    log = stock_change_log(spark, data_dir).persist()
    cells = read_table(spark, data_dir, "sheet_cells").persist()
    stock = cells.filter("workbook LIKE '%BULK STOCK%' OR workbook LIKE '%SP2 DAILY%'")
    times = sorted(r[0] for r in stock.select("workbook_mtime").distinct().collect())
    path, before = fresh_dir(spark, "test-stock"), {}
    for i, time in enumerate(times):
        now = {tuple(r)[:3]: r.stock_mt for r in material_stock_load(spark, data_dir, cells=cells.filter(cells.workbook_mtime <= time)).collect()}
        want = {k: ("insert" if k not in before else "update", before.get(k), v) for k, v in now.items() if k not in before or before[k] != v}
        want |= {k: ("delete", v, None) for k, v in before.items() if k not in now}
        rows = log.filter(log.as_of == time)
        assert {tuple(r)[:3]: tuple(r)[4:] for r in rows.collect()} == want
        before = now
        if i in (len(times) // 2, len(times) - 1):  # the stored table, brought up to date in two steps
            done = times[len(times) // 2] if i == len(times) - 1 else dt.datetime(1900, 1, 1)
            update_stock_table(spark, path, log.filter((log.as_of > done) & (log.as_of <= time)))
            assert {tuple(r)[:3]: r.stock_mt for r in stored_stock(spark, path).collect()} == now


def test_emptied_months(spark):
    """Deleting all stock of a month leaves nothing of it behind."""
    path, schema = fresh_dir(spark, "test-stock"), "site string, material_code string, date_time timestamp_ntz, as_of timestamp_ntz, action string, new_stock_mt double"
    days = [dt.datetime(2026, m, 1) for m in (4, 5)]
    update_stock_table(spark, path, spark.createDataFrame([("s", "a", d, SAVED[0], "insert", 1.0) for d in days], schema))
    update_stock_table(spark, path, spark.createDataFrame([("s", "a", days[0], SAVED[1], "delete", None)], schema))
    assert [r.date_time for r in stored_stock(spark, path).collect()] == days[1:]
