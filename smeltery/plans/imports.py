"""Import history of charge reports: every write of a report file is a batch.

A batch is recorded as running before anything is written and closed as
succeeded or failed afterwards, so an interrupted import shows. Stored charges
carry the id of the batch that wrote them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.merge import merge_latest
from smeltery.operators.sinks import _exists, upsert_table
from smeltery.plans.charge import burden_rows

REPORT = ["site", "report_file"]
BATCH = [*REPORT, "attempt"]
RUNNING, SUCCEEDED, FAILED = "running", "succeeded", "failed"


def batch_id() -> Column:
    """One id per site, report file and attempt."""
    return F.sha2(F.to_json(F.struct(*BATCH)), 256)


def _close(spark: SparkSession, path: str, batches: DataFrame, error: Column) -> None:
    """Close batches: failed where ``error`` has a text, with all their rows as errors; else succeeded."""
    failed = error.isNotNull()
    closed = batches.withColumn("error", error).withColumns({
        "status": F.when(failed, FAILED).otherwise(SUCCEEDED), "row_count": F.when(failed, F.col("timed_rows")).otherwise(F.col("charges")),
        "error_count": F.when(failed, F.col("timed_rows")).otherwise(F.lit(0).cast("long"))})
    upsert_table(spark, path, closed, BATCH, ["site"])


def import_charge_reports(spark: SparkSession, store: str, rows: DataFrame, history: DataFrame,
                          refused: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Write all report files that have not succeeded yet; returns how many failed again.

    ``refused`` names batches that the target does not take: it gets the running batches and
    returns the key of those with an ``error``. If the write itself fails, all
    running batches are closed as failed with its text, and the error is raised."""
    ledger, table = f"{store}/batches", f"{store}/charges"
    batches = rows.groupBy(*REPORT).agg(F.count("charge_time").alias("timed_rows"), F.count_distinct("charge_time").alias("charges"))
    if _exists(spark, ledger):
        known = spark.read.parquet(ledger)
        _close(spark, ledger, known.filter(F.col("status") == RUNNING), F.lit("interrupted"))
        tried = spark.read.parquet(ledger).groupBy(*REPORT).agg(F.max("attempt").alias("tried"), F.max(F.col("status") == SUCCEEDED).alias("done"))
        batches = batches.join(tried, REPORT, "left").filter(~F.coalesce("done", F.lit(False))).withColumn("attempt", F.coalesce("tried", F.lit(0)) + 1).drop("tried", "done")
    else:
        batches = batches.withColumn("attempt", F.lit(1))
    none = F.lit(None)
    upsert_table(spark, ledger, batches.withColumns({
        "import_batch_id": batch_id(), "status": F.lit(RUNNING), "row_count": none.cast("long"), "error_count": none.cast("long"), "error": none.cast("string")}), BATCH, ["site"])
    if not _exists(spark, ledger):  # no report at all
        return 0
    running = spark.read.parquet(ledger).filter(F.col("status") == RUNNING)
    try:
        judged = running if refused is None else running.drop("error").join(refused(running).select(*BATCH, "error"), BATCH, "left")
        taken = rows.join(judged.filter(F.col("error").isNull()).select(*REPORT, "import_batch_id"), REPORT)
        charges = burden_rows(taken, history).drop("codes", "snapshot_id").withColumn("month", F.trunc(F.to_date("charge_time"), "month"))
        upsert_table(spark, table, charges, ["site", "charge_time"], ["site", "month"],
                     merge=lambda current, new: merge_latest(current, new, ["site", "charge_time"], ["row_id"]))
    except Exception as exc:
        _close(spark, ledger, running, F.lit(f"{type(exc).__name__}: {exc}"))
        raise
    _close(spark, ledger, judged, F.col("error"))
    last = spark.read.parquet(ledger).groupBy(*REPORT).agg(F.max_by("status", "attempt").alias("status"))
    return last.filter(F.col("status") == FAILED).count()


def import_history(spark: SparkSession, store: str) -> DataFrame:
    """Every batch with the number of stored charges that came from it."""
    batches = spark.read.parquet(f"{store}/batches")
    if _exists(spark, f"{store}/charges"):
        stored = spark.read.parquet(f"{store}/charges").groupBy("import_batch_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    else:
        stored = batches.select("import_batch_id", F.lit(0).cast("long").alias("stored_rows")).limit(0)
    return batches.join(stored, "import_batch_id", "left").select(
        *BATCH, "import_batch_id", "status", "row_count", "error_count", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "error")
