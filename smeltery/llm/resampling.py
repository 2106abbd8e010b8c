"""Importance resampling of documents towards the texts of a target table.

Words are hashed into buckets. How much more frequent a bucket is in the target
than in the documents gives its gain, and a document's weight is the mean gain
of its words. Documents are drawn without replacement by adding noise to the
weight (Gumbel top-k), so a weight is a log-odds in thousandths.

Weights are exact sums over bit planes: plane k of a document holds, for each
bucket, bit k of the number of its words there. The gains are cut into planes
likewise, positive and negative ones apart. The set bits that two planes have in
common count as a power of two each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.llm.words import chunks, crc32, ended, words
from smeltery.session import checkpoint

BUCKETS = 10_000
# Documents whose bit planes are held at the same time.
BLOCK = 512


def _bucketed(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts, the bucket of every word and the offsets of the texts' words."""
    for _, _, data, offsets in chunks(column):
        starts, ends, _ = words(data)
        lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        yield crc32(lower, starts, ends) % np.uint32(buckets), np.searchsorted(starts, offsets)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket. Each task sends one sum for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _ in _bucketed(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select(ended("text").alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed shares in target and source, in thousandths."""
    size = len(source)
    ratio = (target + 1.0) * float(source.sum() + size) / ((source + 1.0) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def gain_planes(gain: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The signed power of two and the bits of each plane that isn't empty."""
    out = []
    for sign in (1, -1):
        size = np.maximum(sign * gain, 0)
        out += [(sign << k, _packed((size >> k & 1).astype(bool)[None])[0]) for k in range(int(size.max()).bit_length())]
    return out


def summed_gains(found: np.ndarray, bounds: np.ndarray, planes: list[tuple[int, np.ndarray]], buckets: int) -> np.ndarray:
    """Sum of gains over the words of each text, by common bits of count planes and gain planes."""
    out = np.zeros(len(bounds) - 1, np.int64)
    for first in range(0, len(out), BLOCK):
        edges = bounds[first:first + BLOCK + 1]
        text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        places, counts = np.unique(text * buckets + found[edges[0]:edges[-1]], return_counts=True)
        for k in range(int(counts.max(initial=0)).bit_length()):
            rows, at = np.unique(places[counts >> k & 1 == 1] // buckets, return_inverse=True)
            bits = np.zeros((len(rows), buckets), bool)
            bits[at, places[counts >> k & 1 == 1] % buckets] = True
            packed = _packed(bits)
            for value, plane in planes:
                out[first + rows] += (value << k) * np.bitwise_count(packed & plane).sum(axis=1, dtype=np.int64)
    return out


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (number of words) and ``weight``, their mean gain rounded down; 0 without words."""
    planes, buckets = gain_planes(gain), len(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for found, bounds in _bucketed(batch.column(1), buckets):
                sizes.append(np.diff(bounds))
                sums.append(summed_gains(found, bounds, planes, buckets))
            n = np.concatenate(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(np.concatenate(sums) // np.maximum(n, 1))], ["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), ended("text").alias("text")).mapInArrow(run, "doc_id long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20, buckets: int = BUCKETS) -> DataFrame:
    """Every document with its weight and score, and its rank if it is among the ``percent`` drawn.

    Only documents of at least ``least_words`` words can be drawn; equal scores
    go by the smaller doc_id. Null and empty texts have no words and weight 0. A null doc_id takes
    part with the noise of an empty id. Rows with one doc_id are documents of their own that share
    their noise. Empty tables give an empty result or, for the target, even shares.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = checkpoint(weights(docs, gain).withColumn("score", F.col("weight") + noise(seed)))
    able = F.col("n_features") >= least_words
    # A weight lies between the least and the greatest gain, and the noise within about 25,000,
    # so there are some ten thousand scores, however many documents share them.
    sizes = scored.where(able).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = int(sizes["count"].sum()) * percent // 100
    before = (sizes["count"].cumsum() - sizes["count"]).astype("int64")
    ahead = list(zip(sizes["score"][before < drawn].tolist(), before[before < drawn].tolist(), strict=True))
    reached = able & (F.col("score") >= ahead[-1][0]) if ahead else F.lit(False)
    own = Window.partitionBy("score").orderBy("doc_id", "n_features", "weight")
    ranked = scored.where(reached).join(F.broadcast(docs.sparkSession.createDataFrame(ahead, "score long, ahead long")), "score").withColumn(
        "rank", F.col("ahead") + F.row_number().over(own))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(scored.where(~reached).select(*columns, F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark texts."""
    return resample(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"), percent=10, seed=2024)
