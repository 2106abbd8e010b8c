"""Stored load tables equal their loads for the days that were recomputed."""

import datetime as dt

SCHEMA = "site string, run_date date, cast_no string, value double"
DAYS = [dt.date(2026, 6, d) for d in (1, 2)]


def files_read(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString().count("] parquet")


def test_both_exports_come_from_stored_rows(spark, data_dir, monkeypatch):
    from smeltery.plans import sinks
    written, write = [], sinks.export_partitioned
    monkeypatch.setattr(sinks, "export_partitioned", lambda df, *to: (written.append(files_read(df)), write(df, *to)))
    sinks.snapshot_export(spark, data_dir)
    assert written == [0, 0]
