"""Language of texts by prediction by partial matching over bytes.

For each language, contexts of up to three bytes predict the next one; where a byte has
not followed a context, an escape probability leads to the next shorter context.
Once learned, the model is frozen, so the code length of every context and
byte is worked out beforehand, and a text costs one lookup per byte for all languages together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.sampling import about_each
from smeltery.llm.words import chunks, ended

# Bytes told apart: the most frequent ones of the texts learned from, folded to lower case. Others count as one.
SYMBOLS = 40
ORDER = 3
SAMPLE_ROWS = 6000
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[33:65] = 32
_FOLD[:32] = 32


def _codes(data: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; the first three have none before them."""
    s = symbol[data].astype(np.int32)
    code = s[:len(s) - ORDER]
    for i in range(1, ORDER + 1):
        code = code * SYMBOLS + s[i:len(s) - ORDER + i]
    return np.concatenate([np.zeros(min(ORDER, len(s)), np.int32), code])


def _by_text(codes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    for a, b in zip(offsets, offsets[1:], strict=False):
        yield codes[min(a + ORDER, b):b]


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each context and byte, from counts with one axis per byte of the context and one for the byte."""
    share = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.sum(tuple(range(ORDER - order))) if order < ORDER else counts
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        scale = np.maximum(total + kinds, 1)
        share = np.where(seen > 0, seen / scale, np.where(total > 0, kinds / scale, 1) * share)
    return -np.log2(np.maximum(share, 1e-12)).astype(np.float32)


def learn(docs: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, the symbol of every byte, and the code lengths, from about ``rows`` texts with a language, more if some languages are rare."""
    some = about_each(docs.where("lang is not null"), "lang", rows).select(F.col("lang").cast("string").alias("lang"), ended("text").alias("text"))

    def bytes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for _, _, data, _ in chunks(batch.column(1)):
                total += np.bincount(_FOLD[data], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    common = some.mapInArrow(bytes_of, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "byte").limit(SYMBOLS - 1).collect()
    symbol = np.zeros(256, np.uint8)
    symbol[[r.byte for r in common]] = np.arange(1, len(common) + 1)
    symbol = symbol[_FOLD]

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            parts = {name: [] for name in set(names)}
            for row, _, data, offsets in chunks(batch.column(1)):
                for i, own in enumerate(_by_text(_codes(data, symbol), offsets)):
                    parts[names[row + i]].append(own)
            for name, own in parts.items():
                code, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(code), pa.string()), pa.array(code, pa.int64()), pa.array(n)], ["lang", "code", "n"])

    found = some.mapInArrow(grams, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.lang for r in found})
    tables = []
    for name in languages:
        counts = np.zeros(SYMBOLS ** (ORDER + 1))
        own = [(r.code, r.n) for r in found if r.lang == name]
        counts[[c for c, _ in own]] = [n for _, n in own]
        tables.append(code_lengths(counts.reshape((SYMBOLS,) * (ORDER + 1))).ravel())
    return languages, symbol, np.stack(tables, 1) if tables else np.zeros((SYMBOLS ** (ORDER + 1), 0), np.float32)


def identify(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the chosen language's share of the probability.

    ``known`` holds texts with their ``lang``. A text that is null or has no letter is "und" with score 0, and so is all if
    nothing is known. Of equally likely languages the first by name is chosen.
    """
    languages, symbol, table = learn(known)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((len(batch), len(languages)))
            for row, _, data, offsets in chunks(batch.column(2)):
                lengths = shared.value[_codes(data, symbol)]
                for i, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
                    bits[row + i] = lengths[min(a + ORDER, b):b].sum(0, dtype=np.float64)
            best = bits.argmin(1)
            share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            letters = np.array(batch.column(1).to_pylist(), bool)
            names = [languages[i] if known else UNKNOWN for i, known in zip(best.tolist(), letters.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.where(letters, share, 0.0))], ["doc_id", "lang_pred", "score"])

    if not languages:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)).alias("letters"), ended("text").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
