"""Choosing one row per key by source order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per key, the whole row that comes last in ``order``.

    Unlike ``dropDuplicates`` the winner is deterministic: rows are ranked by
    the ``order`` columns descending, so ties must be broken by the caller
    with a unique column (a row id or a source position).
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() if isinstance(c, str) else c
                                            for c in order])
    return (df.withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1).drop("__rank"))


def latest_revision(df: DataFrame, position: list[str], revision: str) -> DataFrame:
    """Cells of the latest revision per cell position, exact repeats once.

    A workbook is re-read when it is saved again; every cell position keeps
    the value of its newest revision only.
    """
    return keep_last(df, position, [revision])
