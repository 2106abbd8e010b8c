"""Quality rules: a decision list learned from labelled document statistics.

Sequential covering grows one conjunction of thresholds at a time on two
thirds of the labelled rows, prunes it on the rest, and goes on with the rows
that it leaves. The list becomes one ordered conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.statistics import MEASURES, with_statistics

# Labelled documents that the list is learned from; scores are given to all documents.
SAMPLE_ROWS = 6000
MOST_RULES = 8
MOST_CONDITIONS = 3
# Share of poor documents among those that a rule rejects, at least, on rows it was not grown on.
PRECISION = 0.95


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.measure] > self.threshold if self.above else table[self.measure] <= self.threshold

    def column(self) -> Column:
        measure = F.col(f"stats.{self.measure}")
        return measure > self.threshold if self.above else measure <= self.threshold


def _covered(rule: tuple[Condition, ...], table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.holds(table) for c in rule)])


def _grow(table: dict[str, np.ndarray], poor: np.ndarray, open_rows: np.ndarray) -> tuple[Condition, ...]:
    """Add the condition that gains most information until no good document is left.

    Its threshold lies half-way between the two sides.
    """
    rule: tuple[Condition, ...] = ()
    inside = open_rows.copy()
    while len(rule) < MOST_CONDITIONS and (poor & inside).any() and (~poor & inside).any():
        bits = np.log2(poor[inside].mean())
        best, best_gain = None, 0.0
        for measure, values in table.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 99))):
                for above in (True, False):
                    picked = inside & (values > threshold if above else values <= threshold)
                    hits = (poor & picked).sum()
                    gain = hits * (np.log2(hits / picked.sum()) - bits) if hits else 0.0
                    if gain > best_gain:
                        best, best_gain = Condition(measure, above, float(threshold)), gain
        if best is None:
            break
        values, side = table[best.measure][inside], table[best.measure][inside] > best.threshold
        rule += (Condition(best.measure, best.above, float((values[~side].max() + values[side].min()) / 2)) if side.any() and not side.all() else best,)
        inside &= rule[-1].holds(table)
    return rule


def learn(table: dict[str, np.ndarray], poor: np.ndarray) -> list[tuple[Condition, ...]]:
    """Rules that reject, in order. No rules if either kind of document is missing."""
    n = len(poor)
    grow = np.arange(n) % 3 != 0
    left, rules = np.ones(n, bool), []
    while len(rules) < MOST_RULES:
        rule = _grow(table, poor, left & grow)
        if not rule:
            break

        def worth(part: tuple[Condition, ...]) -> float:
            inside = _covered(part, table, n) & left & ~grow
            return (2 * poor[inside].sum() - inside.sum()) / max(inside.sum(), 1)

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        inside = _covered(rule, table, n) & left
        if inside[~grow].sum() < 3 or poor[inside & ~grow].mean() < PRECISION:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[tuple[Condition, ...]]:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their id; quality 0 is poor."""
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    found = with_statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")).select("quality", *[f"stats.{x}" for x in MEASURES], F.xxhash64("doc_id")).collect()
    found.sort(key=lambda r: (r[-1], r))
    values = np.array([r[:-1] for r in found], float).reshape(len(found), 1 + len(MEASURES))
    return learn({x: values[:, 1 + i] for i, x in enumerate(MEASURES)}, values[:, 0] == 0)


def verdict(rules: list[tuple[Condition, ...]]) -> Column:
    """False for documents that a rule rejects; the first rule that fits decides."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        fits = F.lit(True)
        for condition in rule:
            fits = fits & condition.column()
        out = out.when(fits, False)
    return out.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows with ``stats``, ``base_failed`` and ``kept``.

    Texts under 20 words, or with over 30 % of their words in repeated passages, fail whatever was
    learned; so null and empty texts are rejected. Without labels only these two rules hold.
    """
    rows = with_statistics(docs)
    failed = (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))
    rows = rows.withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & verdict(learn_from(docs, labels)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    rows = judge(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return rows.select("doc_id", *[f"stats.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns."""
    judged = judge(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), "doc_id", "text"), labels)
    # The row number keeps the filter above the statistics; below them it would work them out again, once for each of their uses.
    return judged.withColumn("number", F.monotonically_increasing_id()).where("kept and number >= 0").select("whole.*")
