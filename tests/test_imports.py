"""Import batches over failures, an interruption and a retry."""

import pytest
from pyspark.sql import functions as F

from smeltery.plans import imports
from smeltery.plans.charge import charge_burden_load
from smeltery.session import fresh_dir
from smeltery.sources.tables import read_table


def test_life_of_import_batches(spark, data_dir, monkeypatch):
    store, rows, hoppers = fresh_dir(spark, "test-import"), read_table(spark, data_dir, "charge_rows"), read_table(spark, data_dir, "hopper_history")
    files = rows.select("report_file").distinct().count()

    def down(*args, **kwargs):
        assert spark.read.parquet(f"{store}/batches").filter("status = 'running'").count() == files  # recorded before the write
        raise OSError("disk is full")

    with monkeypatch.context() as broken:
        broken.setattr(imports, "burden_rows", down)
        with pytest.raises(OSError):
            imports.import_charge_reports(spark, store, rows, hoppers)
    first = imports.import_history(spark, store).collect()
    assert {(r.status, r.error, r.stored_rows) for r in first} == {("failed", "OSError: disk is full", 0)}

    late = F.col("report_file").contains("1300")
    refuse = lambda running: running.filter(late).withColumn("error", F.lit("refused"))
    assert imports.import_charge_reports(spark, store, rows, hoppers, refuse) == rows.filter(late).select("report_file").distinct().count() > 0
    assert imports.import_charge_reports(spark, store, rows, hoppers) == 0
    assert imports.import_charge_reports(spark, store, rows, hoppers) == 0  # nothing is left to do

    batches = imports.import_history(spark, store).toPandas()
    lines = rows.select("row_id", "site", "report_file", "charge_time").toPandas()
    timed = lines.dropna(subset=["charge_time"])
    winners = timed.sort_values("row_id").groupby(["site", "charge_time"]).last().groupby("report_file").size()
    assert batches.import_batch_id.is_unique and len(batches) == 2 * files + batches[batches.attempt == 3].report_file.nunique()
    for b in batches.itertuples():
        own = timed[timed.report_file == b.report_file]
        good = b.attempt == (3 if "1300" in b.report_file else 2)
        assert b.status == ("succeeded" if good else "failed")
        assert b.row_count == (own.charge_time.nunique() if good else len(own)) and b.error_count == (0 if good else len(own))
        assert b.stored_rows == (winners.get(b.report_file, 0) if good else 0)
    assert batches.stored_rows.sum() == charge_burden_load(spark, data_dir).count()
