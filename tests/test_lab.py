import os

from smeltery.plans import lab


CASES = ["shift_average", "rm_chemistry_load", "drop_marker_rows", "forward_fill_dates", "shift_timestamps",
         "strict_clock_times", "sieve_size_classes", "fines_analysis_load", "dust_basic_load", "dust_chemical_load",
         "ash_analysis_load", "material_strength_load", "online_offline_split", "plant_filter",
         "check_unique_keys", "route_material_columns", "sheet_by_name", "shift_outer_join"]


def test_late_corrections_are_reported(spark):
    import datetime as dt

    from smeltery.plans.lab import missed_corrections
    day = dt.datetime(2026, 6, 1)

    def cell(row, saved, num, text=None, date=day):
        return "s", "w", " Coke ", row, 1, day + dt.timedelta(days=saved), date, None, num, text

    rows = [cell(1, 1, 5.0), cell(1, 4, 6.0),  # changed late
            cell(2, 1, 5.0), cell(2, 4, 5.0, " "),  # saved again
            cell(3, 3, None, "x"),  # came late
            cell(4, 5, None, ""),  # came late, but blank
            cell(5, 1, 1.0), cell(5, 2, 2.0), cell(5, 2, 2.0),  # changed in time
            cell(6, 9, 1.0, date=None)]
    lab = spark.createDataFrame(rows, "site string, workbook string, sheet string, row_no int, col int, workbook_mtime timestamp_ntz, "
                                      "date_cell timestamp_ntz, date_text string, value_num double, value_text string")
    assert [tuple(r) for r in missed_corrections(lab).collect()] == [("s", "COKE", day.date(), 1, 1, day + dt.timedelta(days=4))]


def merges_cells_by_hash(frame):
    """Whether the first aggregation over the scan hashes; a maximum of texts would sort every cell."""
    plan = frame._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate(" in line][-1].lstrip(" :+-").startswith("HashAggregate")


def test_dates_are_filled_without_sorting_cells(spark, data_dir):
    assert merges_cells_by_hash(lab.forward_fill_dates(spark, data_dir))


def test_shifts_are_timed_without_sorting_cells(spark, data_dir):
    assert merges_cells_by_hash(lab.shift_timestamps(spark, data_dir))


def test_cells_are_dealt_out_in_the_set_number_of_parts(spark, data_dir):
    """Small compressed parts would else be merged into few tasks that hold many more cells than they seem to."""
    from smeltery.operators.cells import by_sheet_row, row_contexts
    readings = spark.read.parquet(f"{data_dir}/lab_readings.parquet")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert by_sheet_row(readings).rdd.getNumPartitions() == parts
    assert row_contexts(readings, "shift_text").rdd.getNumPartitions() == parts


def test_sheets_are_found_by_folded_name(spark):
    from smeltery.operators.cells import of_sheets
    names = ["BF1 Sinter  Lab ", "\tbf1 sinter lab", "sinter", "sinter 2", "bf1sinter lab", None]
    found = of_sheets(spark.createDataFrame([(n,) for n in names], "sheet string"), "bf1 sinter lab", "sinter")
    assert {r.sheet for r in found.collect()} == set(names[:3])
