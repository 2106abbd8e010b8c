"""Spelling variants: words that differ from a more frequent word by a single edit.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Their common beginning and common end then cover the longer word but for
one letter. Such words share the first half of the shorter one or its second half,
so only words that share a half are compared: as rows of a matrix of code points,
block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.groups import whole_groups
from smeltery.llm.words import chunks, ended, words
from smeltery.session import checkpoint

LEAST_LETTERS = 5
LEAST_TIMES = 3
# A word's form is at least so many times as frequent.
MORE_FREQUENT = 2
# Most words of a block, and most code points if the words are long.
BLOCK = 512
BLOCK_LETTERS = 1 << 16
# Bytes of text whose words are counted together before the shuffle.
COUNTED = 1 << 23


def letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text with A-Z in lower case, and start, end and hash of its maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF."""
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    latin = data == 0xC3  # the first of the two bytes of U+00C0 to U+00FF
    latin[1:] |= latin[:-1]
    only = np.where((lower >= 97) & (lower <= 122) | latin, lower, np.uint8(32))
    return lower, *words(only)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every word of enough letters and occurrences in all texts, null ones left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, _ in chunks(batch.column(0), COUNTED):
                lower, starts, ends, hashes = letter_runs(data)
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                own = [lower[a:b].tobytes().decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(counts)], ["word", "n"])

    found = docs.select(ended("text").alias("text")).mapInArrow(run, "word string, n long")
    return found.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)


def code_points(own: list[str], backwards: bool = False) -> np.ndarray:
    """One row for each word, filled up with zeros."""
    return np.array([w[::-1] for w in own] if backwards else own, np.str_).view(np.uint32).reshape(len(own), -1)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal code points that rows begin with; the rows differ somewhere."""
    return np.argmin(a == b, axis=1)


def near_rows(own: list[str], ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the same group whose words are a single edit apart, and the lengths of their common beginnings.

    ``ends`` holds the end of each row's group. The matrix is compared with itself, shifted by one more row each time.
    """
    there, back, size = code_points(own), code_points(own, True), np.char.str_len(own)
    for shift in range(1, int((ends - np.arange(len(ends))).max(initial=0))):
        a = np.flatnonzero(np.arange(len(ends)) + shift < ends)
        begin = _common(there[a], there[a + shift])
        near = begin + _common(back[a], back[a + shift]) >= np.maximum(size[a], size[a + shift]) - 1
        yield a[near], a[near] + shift, begin[near]


def near_words(counts: DataFrame) -> DataFrame:
    """Both directions of every pair of near words: ``word``, ``near`` and its ``near_n``."""
    length = F.char_length("word")

    def halves(short: F.Column) -> list[F.Column]:
        # `short` is the length of the shorter word of a pair
        half = F.floor(short / 2).cast("int")
        return [F.struct(short.alias("short"), F.lit(0).alias("side"), F.left("word", half).alias("half")),
                F.struct(short.alias("short"), F.lit(1).alias("side"), F.right("word", short - half).alias("half"))]

    placed = counts.select("word", "n", F.explode(F.array(*halves(length), *halves(length - 1))).alias("p")).select("p.*", "word", "n")
    key = ["short", "side", "half"]
    most = F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.floor(F.lit(BLOCK_LETTERS) / (F.col("short") + 1))))
    blocks = placed.groupBy(key).agg(F.count("*").alias("members"), F.min(F.char_length("word")).alias("least")).where("members > 1 and least = short")
    blocks = blocks.select(*key, F.ceil(F.col("members") / most).cast("int").alias("blocks"))
    # Each block meets itself and every other one, in a place of its own.
    member = placed.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    met = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *key, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "word", "n")
    place = [*key, "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, len(place)):
            short, side, i, j, block = (rows[c].to_numpy() for c in ("short", "side", "i", "j", "block"))
            own, n = rows["word"].to_pylist(), rows["n"].to_numpy()
            ends = np.repeat(bounds[1:], np.diff(bounds))
            edges = np.concatenate([[0], np.flatnonzero(np.diff(short)) + 1, [len(short)]])  # words of like length share a matrix
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                size = np.char.str_len(own[first:last])
                for a, b, begin in near_rows(own[first:last], ends[first:last] - first):
                    fits = np.minimum(size[a], size[b]) == short[first]
                    a, b = a + first, b + first
                    fits &= (side[a] == 0) | (begin < short[a] // 2)  # else the pair is found by its first half
                    fits &= (i[a] == j[a]) | (block[a] != block[b])
                    a, b = a[fits], b[fits]
                    x, y = np.concatenate([a, b]), np.concatenate([b, a])
                    yield pa.RecordBatch.from_arrays([pa.array([own[k] for k in x], pa.string()), pa.array([own[k] for k in y], pa.string()), pa.array(n[y])], ["word", "near", "near_n"])

    return met.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` from it reaches.

    Every turn doubles the steps taken. A form is at least twice as frequent as its word, so a path has
    at most 63 steps, and turns are few.
    """
    reached = checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = checkpoint(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def variants(docs: DataFrame) -> DataFrame:
    """The words of all texts, each with its form and the root that forms lead to.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near words) and ``form_n``. The form is the most frequent near
    word, the first in code-point order among equals, if it is at least twice as frequent as the word; else null. Without a form, a word
    is its own root. Null and empty texts have no words; repeated rows count again; an empty table gives no rows.
    """
    counts = checkpoint(word_counts(docs))
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    known = checkpoint(counts.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.less") >= MORE_FREQUENT * F.col("n"), F.col("best")).alias("best")))
    found = known.select("word", F.col("best.form").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n"))
    return found.join(roots(found.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
