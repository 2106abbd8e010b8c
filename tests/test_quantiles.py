"""Approximate quantiles: every reported value must be a member of its group
whose rank is within the promised error of the exact rank."""

import math

from smeltery.plans import lab
from smeltery.plans.charge import latest_charges


def rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sheet_claims_are_greedy(spark):
    # Workbook and sheet names made up for the test.
    sheets = [("wb1", "COKE PRODUCT FY25-26"), ("wb1", "NUT COKE BF1+2 25-26"), ("wb1", "PCI COAL BF1+2 25-26"),
              ("wb2", "NUT COKE"), ("wb2", "COKE"), ("wb3", "PCI"), ("wb3", "OTHER")]
    df = spark.createDataFrame(sheets, "workbook string, sheet string")
    got = sorted(tuple(r) for r in lab.claim_sheets(df).collect())
    import fnmatch
    import re
    want = []
    for wb in sorted({w for w, _ in sheets}):
        names = sorted((re.sub(r"[^A-Z0-9]", "", s.upper()), s) for w, s in sheets if w == wb)
        taken = set()
        for material, pattern in lab.ASH_PATTERNS:
            for key, s in names:
                if fnmatch.fnmatchcase(key, pattern) and s not in taken:
                    taken.add(s)
                    want.append((wb, material, s))
                    break
    assert got == sorted(want)
