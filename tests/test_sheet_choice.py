"""Sheets chosen for run dates: ash workbooks by fiscal year, hot-metal sheets around a month's end."""

import datetime as dt
import os

from smeltery.plans import lab, reports
from smeltery.schemas import TABLES

DAY = dt.date(2026, 3, 31)


def test_expected_ash_workbook(spark, tmp_path):
    """Made-up workbooks: two named for 25-26, none for 26-27; the later saved one of equals is used, and each sheet is claimed once."""
    sheets = {("ASH LAB 25-26.xlsx", 5): ["NUT COKE PROD", "COKE PRODUCT", "A PCI"], ("Ash-Lab 25 26 ASH LAB.xlsx", 4): ["PCI"],
              ("ASH LAB old.xlsx", 9): ["nut coke", "Coke Prod B", "coke prod a"], ("OTHER 26-27.xlsx", 9): ["PCI"]}
    cells = [("s", book, dt.datetime(2026, 1, day), sheet) for (book, day), names in sheets.items() for sheet in names]
    frame = spark.createDataFrame(cells, "site string, workbook string, workbook_mtime timestamp_ntz, sheet string")
    frame.write.parquet(f"{tmp_path}/lab_readings.parquet")
    found = lab.sheet_by_pattern_expected(spark, str(tmp_path)).filter("run_date BETWEEN '2026-03-31' AND '2026-04-01'").collect()
    named, old = "ASH LAB 25-26.xlsx", "ASH LAB old.xlsx"
    assert sorted(tuple(r)[1:] for r in found) == [
        (DAY, "coke", named, "COKE PRODUCT", False), (DAY, "nutcoke", named, "NUT COKE PROD", False), (DAY, "pci", named, "A PCI", False),
        (dt.date(2026, 4, 1), "coke", old, "coke prod a", True), (dt.date(2026, 4, 1), "nutcoke", old, "nut coke", True)]


def test_casts_across_a_month_boundary(spark, tmp_path):
    """Made-up casts: one received just after midnight on the first of March, one far from its sheet's month, one read twice."""
    casts = {"MAR-26": [("1", dt.datetime(2026, 3, 1), "00:10"), ("2", dt.datetime(2026, 3, 5), "10:00"), ("3", dt.datetime(2026, 7, 5), "10:00")],
             "FEB-26": [("2", dt.datetime(2026, 3, 5), "11:00"), ("4", dt.datetime(2026, 2, 3), None)], "X FEB-26": [("5", dt.datetime(2026, 2, 3), None)]}
    cells, saved = [], dt.datetime(2026, 3, 9)
    for idx, (sheet, lines) in enumerate(casts.items()):
        add = lambda row, col, text=None, ts=None: cells.append(("s", "s HOT METAL AND SLAG 25-26.xlsx", saved, sheet, idx, row, col, "text" if text else "datetime", text, None, ts))
        for col, name in reports.EXPECTED_COLUMNS.items():
            add(4, col, name)
        for row, (cast, day, clock) in enumerate(lines, start=6):
            add(row, 3, cast)
            add(row, 2, ts=day)
            if clock:
                add(row, 5, clock)
    spark.createDataFrame(cells, TABLES["sheet_cells"]).write.parquet(f"{tmp_path}/sheet_cells.parquet")
    found = reports.hot_metal_month_window(spark, str(tmp_path)).select("run_date", "cast_no", "sheet", "adjacent").collect()
    assert sorted(map(tuple, found)) == [(dt.date(2026, 2, 3), "4", "FEB-26", False), (dt.date(2026, 2, 28), "1", "MAR-26", True), (dt.date(2026, 3, 5), "2", "FEB-26", True)]
