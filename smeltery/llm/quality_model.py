"""Quality of texts by gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.boosting import fit
from smeltery.llm.near_duplicates import shingles
from smeltery.llm.words import chunks, ended, words

SAMPLE_ROWS = 8000
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b".,;:", b"!?", b"\n", b" \t"]


def statistics(column: pa.Array) -> np.ndarray:
    """One row per text: its size, the shares of kinds of characters, and how much of it repeats."""
    out = np.zeros((len(column), len(_KINDS) + 6))
    for row, end, data, offsets in chunks(column):
        size = np.maximum(np.diff(offsets), 1)
        for k, kind in enumerate(_KINDS):
            table = np.zeros(256, np.int64)
            table[list(kind)] = 1
            out[row:end, k] = np.add.reduceat(table[data], offsets[:-1]) / size
        starts, ends, hashes = words(data)
        bounds = np.searchsorted(starts, offsets)
        length = np.concatenate([[0], np.cumsum(ends - starts)])
        n = np.diff(bounds)
        some = np.maximum(n, 1)
        out[row:end, -6] = np.log1p(n)
        out[row:end, -5] = np.diff(length[bounds]) / some
        out[row:end, -4] = n / np.maximum(1, out[row:end, 5] * size)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            own = hashes[a:b]
            parts = np.sort(shingles(own))
            out[row + i, -3] = len(np.unique(own)) / some[i]
            out[row + i, -2] = (parts[1:] == parts[:-1]).sum() / some[i]
            out[row + i, -1] = (own[1:] == own[:-1]).sum() / some[i]
    return out


def scored(docs: DataFrame, labelled: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``score``, the probability of quality 1.

    ``labelled`` has ``doc_id`` and ``quality``; at most ``rows`` of them are learned from, chosen by a hash of the id. Null and empty texts get a score
    like any other. Without labels of both kinds all scores are the same.
    """
    known = labelled.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    width = len(_KINDS) + 6

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = statistics(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.int64()), pa.array(list(table), pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    some = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("long"), ended("text").alias("text"))
    found = sorted(some.mapInArrow(measure, "doc_id long, quality long, x array<double>").collect())
    trees = fit(np.array([r.x for r in found]).reshape(-1, width), np.array([r.quality for r in found]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.score(statistics(batch.column(1))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), ended("text").alias("text")).mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; from 0.3 on a text counts as good."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    found = scored(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), labels.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
