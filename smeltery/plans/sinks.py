"""Sink rules and writers applied to the charge table.

These jobs show the row rules every write applies (keys required, plant time
to UTC, empty payloads dropped, non-positive measures nulled), the metric
points sent to the time-series store, the import audit per report file, the
partitioned export and the fan-out to several targets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.calendar import plant_to_utc
from smeltery.operators.burden import WEIGHT_COLUMNS
from smeltery.operators.joins import master_keys
from smeltery.operators.merge import line_protocol, metric_points as points_of, point_field_counts, \
    prepare_payload as payload_rules
from smeltery.operators.sinks import export_partitioned, fan_out, parquet_writer
from smeltery.plans import reports
from smeltery.plans.lab import DUST_BASIC_FIELDS, DUST_CHEMICAL_FIELDS, dust_basic_rows, dust_chemical_rows, only_active
from smeltery.session import checkpoint, fresh_dir
from smeltery.sources.tables import read_table

CHARGE_FIELDS = {f"hopper_{i}": f"hopper_{i}_act" for i in range(1, 20)}


def charge_payload(rows: DataFrame) -> DataFrame:
    return payload_rules(rows.select("row_id", "site", "charge_time", "charge_no", *WEIGHT_COLUMNS),
                         keys=["site", "charge_time"], payload=["charge_no", *WEIGHT_COLUMNS],
                         measures=WEIGHT_COLUMNS, plant_time="charge_time")


def prepare_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge rows after the sink's row rules."""
    out = charge_payload(read_table(spark, base_dir, "charge_rows"))
    return out.select("row_id", "site", "date_time", "charge_no", *WEIGHT_COLUMNS)


def metric_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge rows as time-series points tagged by site."""
    rows = read_table(spark, base_dir, "charge_rows")
    return points_of(rows, "charge_data", "charge_time", ["site"], CHARGE_FIELDS, carry=["row_id"])


def _record(rows: DataFrame, measurement: str, plant_time: str, tags: list[str], fields: Column) -> DataFrame:
    """Rows as records for the time-series store; fields may still be NULL."""
    tag_map = F.create_map(*[x for t in ["site", *tags] for x in (F.lit(t), F.col(t).cast("string"))])
    return rows.select(F.lit(measurement).alias("measurement"), plant_to_utc(F.col(plant_time).cast("timestamp_ntz")).alias("time"),
                       F.map_filter(tag_map, lambda k, v: v.isNotNull()).alias("tags"), fields.alias("fields"))


def _columns(names: list[str]) -> Column:
    return F.create_map(*[x for n in names for x in (F.lit(n), F.col(n).cast("double"))])


def plant_records(lab: DataFrame, cells: DataFrame, materials: DataFrame) -> DataFrame:
    """Production, dust, hot metal and stock as records, with values as reported (zeros and negatives stay)."""
    active = master_keys(materials).filter("active").select(F.col("key").alias("__code"))
    of = lambda title: cells.filter(F.col("workbook").contains(title))
    production = reports.production_values(of(reports.PRODUCTION)).groupBy("site", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("values"))
    parts = [
        _record(production, "dpr_data", "date", [], F.col("values")),
        _record(only_active(dust_basic_rows(lab), active), "dust_basic_analysis", "date", ["material_code"], _columns(list(DUST_BASIC_FIELDS.values()))),
        _record(only_active(dust_chemical_rows(lab), active), "dust_chemical_analysis", "date", ["material_code"], _columns(DUST_CHEMICAL_FIELDS)),
        _record(reports.hot_metal_readings(of(reports.HOT_METAL)), "hotmetal_slag_updated_data", "date_time", ["lab_sample_id", "cast_no"],
                _columns(reports.HOT_METAL_MEASURES)),
        _record(reports.stocks_by_time(reports.latest_sheets(of(reports.BULK_STOCK))), "rm_stock", "report_time", [], F.col("stocks")),
    ]
    return reduce(DataFrame.unionByName, parts)


def plant_metric_points(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the plant's results as line protocol below ``out_dir``, with the values written and
    skipped per field beside them; returns the points."""
    out = out_dir or fresh_dir(spark, "plant-points")
    computed = plant_records(*[read_table(spark, base_dir, t) for t in ("lab_readings", "sheet_cells", "materials")])
    computed.write.mode("overwrite").parquet(f"{out}/records")  # computed once for the points and both reports
    records = spark.read.schema(computed.schema).parquet(f"{out}/records")
    filled = records.withColumn("fields", F.map_filter("fields", lambda k, v: v.isNotNull()))
    points = filled.filter(F.col("time").isNotNull() & (F.size("fields") > 0))
    write_points(points, f"{out}/points")
    point_field_counts(records).write.mode("overwrite").parquet(f"{out}/counts")
    return points


def write_points(points: DataFrame, path: str) -> None:
    """Write points as line-protocol text files, one batch per partition."""
    points.select(line_protocol(points).alias("value")).write.mode("overwrite").text(path)


def audit_batches(rows: DataFrame, domain: str = "charge") -> DataFrame:
    """One import batch per report file with row and error counts."""
    return (rows.groupBy("report_file").agg(F.min("site").alias("site"), F.count(F.lit(1)).alias("row_count"),
                                            F.count_if(F.col("charge_time").isNull()).alias("error_count"))
            .select(F.concat(F.lit(f"{domain}-"), F.sha2("report_file", 256)).alias("import_batch_id"),
                    F.lit("excel").alias("source_type"), F.lit(domain).alias("domain"),
                    F.col("report_file").alias("source_filename"), "site", "row_count", "error_count",
                    F.lit("succeeded").alias("status")))


def import_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import batch per charge report file."""
    return audit_batches(read_table(spark, base_dir, "charge_rows"))


def snapshot_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the charge table partitioned by site and plant day; returns the
    rows written per partition, read back from the written dataset."""
    from smeltery.plans.charge import burden_table, burden_rows
    # both datasets are made of these rows
    rows = checkpoint(burden_rows(read_table(spark, base_dir, "charge_rows"), read_table(spark, base_dir, "hopper_history")).drop("codes"))
    final = burden_table(rows)
    day = F.to_date(F.col("date_time") + F.expr("INTERVAL '05:30' HOUR TO MINUTE"))
    out = out_dir or fresh_dir(spark, "charge-export")
    export_partitioned(final.withColumn("day", day), f"{out}/final", ["site", "day"])
    export_partitioned(rows.withColumn("day", F.to_date("charge_time")), f"{out}/raw",
                       ["site", "day"])
    written = spark.read.parquet(f"{out}/final")
    return written.groupBy("site", "day").agg(F.count(F.lit(1)).alias("n_rows"))


def fan_out_write(spark: SparkSession, base_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Write the charge table to every target and report each outcome."""
    from smeltery.plans.charge import charge_burden_load
    df = charge_burden_load(spark, base_dir)
    root = fresh_dir(spark, "fan-out")
    paths = targets or [f"{root}/primary", f"{root}/replica"]
    writers = {p: parquet_writer(p, ["site"]) for p in paths}
    results = fan_out(df, writers)
    counts = [(p, s, e, spark.read.parquet(p).count()) for p, s, e in results]
    return spark.createDataFrame(counts, "target string, status string, error string, rows bigint")
