"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about_each(docs: DataFrame, kind: str, rows: int) -> DataFrame:
    """About ``rows`` documents chosen by a hash of their id, the same ones each time, or all if there are no more.

    Rare values of ``kind`` keep a sixteenth of ``rows`` documents each, or all if they have no more."""
    sizes = docs.groupBy(kind).count()
    total = max(rows, sizes.agg(F.sum("count")).first()[0] or 0)
    shares = sizes.select(kind, F.greatest(F.lit(rows / total), F.lit(rows / 16) / F.col("count")).alias("_share"))
    return docs.join(F.broadcast(shares), kind).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("_share") * (1 << 20)).select(docs.columns)
