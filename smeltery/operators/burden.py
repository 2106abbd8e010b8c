"""Attribution of hopper weights to burden columns.

A charge row carries the weight of each of its 19 hoppers; the hopper
snapshot in force says which material each hopper held. Both are arrays on
the same row after the as-of join, where they are summed per code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import trim_all
from smeltery.schemas import HOPPERS

# The 26 tonnage columns of the charge table, in table order.
BURDEN_COLUMNS = (
    ["sinter_1_mt", "sinter_2_mt", "sinter_3_mt", "sinter_4_mt", "pellet_1_mt", "pellet_2_mt"]
    + [f"ore_{i}_mt" for i in range(1, 13)]
    + ["flux_1_mt", "flux_2_mt", "flux_3_mt", "coke_1_mt", "coke_2_mt",
       "nut_coke_1_mt", "nut_coke_2_mt", "pci_mt"]
)
# Hopper codes whose burden column is not simply ``<code>_mt``.
COLUMN_OVERRIDES = {"pci_1": "pci_mt", "online": "coke_1_mt", "coke_online": "coke_1_mt"}

WEIGHT_COLUMNS = [f"hopper_{i}_act" for i in range(1, HOPPERS + 1)]


def clean_code(c: Column) -> Column:
    """A hopper code trimmed of white space and lower-cased; empty is NULL."""
    return F.nullif(F.lower(trim_all(c)), F.lit(""))


def clean_codes(codes: Column) -> Column:
    """Clean every entry of a hopper code array, keeping hopper order."""
    return F.transform(codes, clean_code)


def column_for_code(code: Column) -> Column:
    """Burden column a code feeds, NULL when the table has no such column."""
    mapped = None
    for src, dst in COLUMN_OVERRIDES.items():
        mapped = F.when(code == src, F.lit(dst)) if mapped is None else mapped.when(code == src, F.lit(dst))
    name = mapped.otherwise(F.concat(code, F.lit("_mt")))
    return F.when(name.isin(BURDEN_COLUMNS), name)


def hopper_pairs(codes: Column) -> Column:
    """Array of ``struct(code, tonnes)`` per hopper, NULL weights as 0."""
    weights = F.array(*[F.col(c) for c in WEIGHT_COLUMNS])
    return F.zip_with(codes, weights,
                      lambda c, w: F.struct(c.alias("code"), (F.coalesce(w, F.lit(0.0)) / 1000.0).alias("tonnes")))


def with_sums(df: DataFrame, pairs: Column, name: str) -> DataFrame:
    """Add ``name``, an array of ``struct(code, tonnes)``: the tonnes of each code
    among a charge's ``pairs`` that hold a code and a weight other than zero.

    The sums are made inside the charge's row, so that nothing is shuffled or sorted,
    however many charges there are. The pairs are a column of their own: inside
    the function that sums a code, they would be built again for every code."""
    code = F.array_distinct(F.transform("__charged", lambda p: p["code"]))
    add = lambda code: lambda t, p: F.when(p["code"] == code, t + p["tonnes"]).otherwise(t)
    sums = F.transform(code, lambda c: F.struct(c.alias("code"), F.aggregate("__charged", F.lit(0.0), add(c)).alias("tonnes")))
    charged = F.filter(pairs, lambda p: p["code"].isNotNull() & (p["tonnes"] != 0))
    return df.withColumn("__charged", charged).withColumn(name, sums).drop("__charged")


def with_burden(df: DataFrame, codes: str = "codes") -> DataFrame:
    """Add the 26 burden columns (tonnes, 0 when nothing maps) to charges
    carrying their snapshot's cleaned ``codes`` array."""
    columns = F.transform(codes, column_for_code)
    out = with_sums(df, hopper_pairs(columns), "__sums").withColumn("__tonnes", F.map_from_entries("__sums"))
    return out.select(*df.columns, *[F.coalesce(F.col("__tonnes")[n], F.lit(0.0)).alias(n) for n in BURDEN_COLUMNS])


def tonnes_by_code(df: DataFrame, codes: str = "codes", keys: tuple[str, ...] = ("site", "charge_time")) -> DataFrame:
    """Long form: one row per charge (``keys``) and code with its tonnes,
    kept when some hopper holding the code has a non-zero weight."""
    return with_sums(df, hopper_pairs(F.col(codes)), "__sums").select(*keys, F.inline("__sums"))
