"""Analyses in force and their tonnes, against a plain search per charge."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from smeltery.plans.charge import charge_material_tonnage
from smeltery.plans.lab import rm_chemistry_load
from smeltery.plans.metallurgy import COMPONENTS, burden_chemistry_input, component_balance, with_analysis_in_force

IST = dt.timedelta(hours=5, minutes=30)


def balance(tonnage, values):
    """``values``: (site, code, component) to a list of (plant time, percent)."""
    out = defaultdict(lambda: [0.0, 0.0, 0.0])
    for site, time, code, tonnes in tonnage:
        for c in COMPONENTS:
            row = out[site, time.date(), c]
            row[0] += tonnes
            before = [v for v in values.get((site, code, c), []) if v[0] <= time]
            if before:
                row[1] += tonnes
                row[2] += tonnes * max(before)[1] / 100
    return out


def check(rows, want):
    assert {(r.site, r.day, r.component) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        assert [r.charged_mt, r.analysed_mt, r.component_mt] == pytest.approx(want[r.site, r.day, r.component], abs=1e-6)


def test_values_are_carried_without_age_limit(spark):
    """Made-up analyses that lack components, months before the charges, and charges before any analysis."""
    rng = random.Random(6)
    start = dt.datetime(2025, 4, 1)
    some = lambda days: start + dt.timedelta(hours=rng.randint(0, days * 24))
    tonnage = [("s", some(200), rng.choice(["ore_1", "pci", "never"]), float(rng.randint(-2, 40))) for _ in range(300)]
    times = {(code, some(120)) for code in ("ore_1", "pci") for _ in range(15)}
    analysed = [("s", code, at, *[rng.choice([None, float(rng.randint(1, 60))]) for _ in COMPONENTS]) for code, at in sorted(times)]
    values = defaultdict(list)
    for _, code, at, *percent in analysed:
        for c, v in zip(COMPONENTS, percent):
            if v is not None:
                values["s", code, c].append((at, v))
    charged = spark.createDataFrame(tonnage, "site string, charge_time timestamp_ntz, code string, tonnes double")
    known = spark.createDataFrame(analysed, "site string, code string, analysed_at timestamp_ntz, " + ", ".join(f"{c} double" for c in COMPONENTS))
    check(component_balance(with_analysis_in_force(charged, known)).collect(), balance(tonnage, values))


def test_charges_are_read_once(spark, data_dir):
    """The analyses in force meet the charges where they are; nothing makes the tonnages a second time."""
    plan = burden_chemistry_input(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("inline(") == 2  # the charged codes, and the components of a day
