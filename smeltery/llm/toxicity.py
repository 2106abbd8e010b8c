"""Toxic spans and documents by a linear-chain conditional random field.

Words, and beginnings of words, that labelled toxic documents hold far more often than
clean ones are evidence. A chain with the states clean and toxic weighs it
against the neighbouring words; its forward and backward sums give each word's probability of being
toxic. Words without evidence all act alike, so a run of them is one power of the
transition matrix, and a text costs as many steps as it has words with evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.boosting import Trees, fit
from smeltery.llm.sampling import about_each
from smeltery.llm.words import chunks, ended, signed, words

SAMPLE_ROWS = 8000
PREFIX_BYTES = 6
# Evidence: in this many toxic documents at least, and so many times as often as in clean ones.
LEAST_DOCUMENTS = 5
LEAST_RATIO = 4.0
_LONGEST_RUN = 64


@dataclass
class Evidence:
    """Sorted hashes of words and beginnings of words with their log-ratios."""

    hashes: np.ndarray
    ratios: np.ndarray

    def of(self, found: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(found), np.float32)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[at] == found, self.ratios[at], 0).astype(np.float32)


@dataclass
class Text:
    """Places of the words with evidence, the evidence (of the word, of its beginning), and the number of words."""

    at: np.ndarray
    ratios: np.ndarray
    n: int


class Chain:
    """The random field: weights are bias, word, beginning, staying clean and staying toxic."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.move = np.exp(np.array([[weights[3], 0.0], [0.0, weights[4]]]))
        quiet = self.move * np.array([1.0, np.exp(weights[0])])
        powers = [np.eye(2)]
        for _ in range(_LONGEST_RUN):  # beyond that a power only repeats its direction
            powers.append(powers[-1] @ quiet)
            powers[-1] /= powers[-1].sum()
        self.quiet = np.array(powers)

    def marginals(self, text: Text) -> np.ndarray:
        """Probability of being toxic for each word with evidence."""
        k = len(text.at)
        if not k:
            return np.zeros(0)
        gaps = np.minimum(np.diff(text.at, prepend=-1, append=text.n) - 1, _LONGEST_RUN)
        between = self.quiet[gaps]
        emit = np.exp(np.minimum(self.weights[0] + text.ratios @ self.weights[1:3], 50)).tolist()
        (a, b), (c, d) = self.move.tolist()
        steps = [(p * a + q * c, p * b + q * d, r * a + s * c, r * b + s * d) for (p, q), (r, s) in between.tolist()]
        forward, x, y = [], 1.0, 1.0
        for (p, q, r, s), e in zip(steps, emit, strict=False):
            x, y = x * p + y * r, (x * q + y * s) * e
            x, y = x / (x + y), y / (x + y)
            forward.append((x, y))
        out, x, y = [0.0] * k, *between[k].sum(1).tolist()
        for i in range(k - 1, -1, -1):
            u, v = forward[i][0] * x, forward[i][1] * y
            out[i] = v / (u + v)
            p, q, r, s = steps[i]
            x, y = p * x + q * y * emit[i], r * x + s * y * emit[i]
            x, y = x / (x + y), y / (x + y)
        return np.array(out)


def _likelihood(weights: np.ndarray, x: np.ndarray, y: np.ndarray, mask: np.ndarray, times: np.ndarray) -> float:
    """Mean log-probability of the labels of windows of words, each counted ``times``, all windows taking a step at once."""
    move = np.array([[weights[3], 0.0], [0.0, weights[4]]])
    emit = (weights[0] + x @ weights[1:3]) * mask
    path, free = emit[:, 0] * y[:, 0], np.stack([np.zeros(len(x)), emit[:, 0]], 1)
    for t in range(1, x.shape[1]):
        on = mask[:, t]
        path = path + on * (emit[:, t] * y[:, t] + move[y[:, t - 1], y[:, t]])
        ahead = np.logaddexp(free[:, :1] + move[0], free[:, 1:] + move[1])
        ahead[:, 1] += emit[:, t]
        free = np.where(on[:, None] > 0, ahead, free)
    return float(np.average(path - np.logaddexp(free[:, 0], free[:, 1]), weights=times)) - 1e-3 * float(weights @ weights)


def train(texts: list[tuple[Text, int]], stands_for: dict[int, float], window: int = 12) -> Chain:
    """Fit the chain to tokens: evidence in a toxic text is a toxic token, all else is clean. A text ``stands_for`` so many of its label."""
    x, y, mask, times = [], [], [], []
    for text, toxic in texts:
        for at in text.at[::max(1, len(text.at) // 4)][:4].tolist():
            begin = max(0, min(at - window // 2, text.n - window))
            inside = (text.at >= begin) & (text.at < begin + window)
            a, b = np.zeros((window, 2)), np.zeros(window, np.int64)
            a[text.at[inside] - begin] = text.ratios[inside]
            b[text.at[inside] - begin] = toxic
            x.append(a)
            y.append(b)
            mask.append((np.arange(window) + begin < text.n).astype(float))
            times.append(stands_for[toxic])
    weights, step, last = np.array([-2.0, 0.5, 0.5, 0.5, 0.5]), np.full(5, 0.2), np.zeros(5)
    if x:
        data = np.stack(x), np.stack(y), np.stack(mask), np.array(times)
        for _ in range(50):  # each weight has a stride of its own that grows while its slope keeps its sign
            slope = np.array([_likelihood(weights + d, *data) - _likelihood(weights - d, *data) for d in 1e-4 * np.eye(5)])
            step = np.clip(np.where(slope * last >= 0, step * 1.2, step * 0.5), 1e-3, 1)
            weights, last = weights + np.sign(slope) * step, slope
    return Chain(weights)


def _read(data: np.ndarray, offsets: np.ndarray, evidence: tuple[Evidence, Evidence]) -> tuple[list[Text], np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, hashes, begins = words(data, PREFIX_BYTES)
    ratios = np.stack([evidence[0].of(hashes), evidence[1].of(begins)], 1)
    places = np.flatnonzero(ratios.any(1))
    bounds = np.searchsorted(starts, offsets)
    cuts = np.searchsorted(places, bounds)
    return [Text(places[p:q] - a, ratios[places[p:q]], int(b - a)) for a, b, p, q in zip(bounds, bounds[1:], cuts, cuts[1:], strict=False)], starts, ends, bounds


def _summary(text: Text, marginals: np.ndarray) -> list[float]:
    total = float(marginals.sum())
    return [total, float(marginals.max(initial=0)), total / max(text.n, 1), float(text.n), float(len(marginals)), len(marginals) / max(text.n, 1)]


def learn(docs: DataFrame, labelled: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[tuple[Evidence, Evidence], Chain, Trees]:
    """Evidence, chain and the score's trees from about ``rows`` labelled documents, chosen by a hash of the id, more if a label is rare."""
    labelled = labelled.where("toxic is not null").select("doc_id", "toxic")
    known = about_each(labelled, "toxic", rows)
    some = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"), ended("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for row, _, data, offsets in chunks(batch.column(2)):
                starts, _, *hashes = words(data, PREFIX_BYTES)
                bounds = np.searchsorted(starts, offsets)
                for kind, found in enumerate(hashes):
                    own = [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                    label = np.repeat(toxic[row:row + len(own)], [len(x) for x in own])
                    values, at = np.unique(np.concatenate(own), return_inverse=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), kind)), pa.array(signed(values)), pa.array(np.bincount(at, label, len(values)).astype(np.int64)),
                                                      pa.array(np.bincount(at, 1 - label, len(values)).astype(np.int64))], ["kind", "hash", "toxic", "clean"])

    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    stands_for = {r.toxic: r["count"] / max(sizes.get(r.toxic, 0), 1) for r in labelled.groupBy("toxic").count().collect()}
    ratio = (F.col("toxic") / max(sizes.get(1, 0), 1)) / ((F.col("clean") + 0.5) / max(sizes.get(0, 0), 1))
    found = some.mapInArrow(count, "kind long, hash long, toxic long, clean long").groupBy("kind", "hash").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    found = found.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)).select("kind", "hash", F.log(ratio).alias("ratio")).collect()

    def evidence_of(kind: int) -> Evidence:
        hashes = np.array([r.hash for r in found if r.kind == kind], np.int64).view(np.uint64)
        order = np.argsort(hashes)
        return Evidence(hashes[order], np.array([r.ratio for r in found if r.kind == kind], np.float32)[order])

    evidence = evidence_of(0), evidence_of(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(2)):
                texts = _read(data, offsets, evidence)[0]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], batch.column(1)[row:end], pa.array([t.n for t in texts], pa.int64()), pa.array([t.at.tolist() for t in texts], pa.list_(pa.int64())),
                                                  pa.array([t.ratios.ravel().tolist() for t in texts], pa.list_(pa.float64()))], ["doc_id", "toxic", "n", "at", "ratios"])

    rows_ = sorted(some.mapInArrow(read, "doc_id long, toxic long, n long, at array<long>, ratios array<double>").collect())
    texts = [(Text(np.array(r["at"], np.int64), np.array(r.ratios).reshape(-1, 2), r.n), r.toxic) for r in rows_]
    chain = train(texts, stands_for)
    table = np.array([_summary(t, chain.marginals(t)) for t, _ in texts]).reshape(-1, 6)
    trees = fit(table, np.array([toxic for _, toxic in texts]), trees=40, smoothing=5.0)
    return evidence, chain, replace(trees, base=trees.base + float(np.log(stands_for.get(1, 1) / stands_for.get(0, 1))))


def scored(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``spans``: start and end, in code points, of words more likely toxic than not.

    ``labelled`` has ``doc_id`` and ``toxic``. Null and empty texts have no spans and a low score. Without labels of both
    kinds, no word is evidence and all scores are the same.
    """
    evidence, chain, trees = learn(docs, labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1)):
                texts, starts, ends, bounds = _read(data, offsets, evidence)
                marginals = [chain.marginals(t) for t in texts]
                spans = []
                for i, (text, m) in enumerate(zip(texts, marginals, strict=True)):
                    at = bounds[i] + text.at[m >= 0.5]
                    if len(at):
                        points = np.cumsum((data[offsets[i]:offsets[i + 1]] & 0xC0) != 0x80)
                        spans.append([{"start": int(a), "end": int(b)} for a, b in zip(points[starts[at] - offsets[i]] - 1, points[ends[at] - 1 - offsets[i]], strict=True)])
                    else:
                        spans.append([])
                table = np.array([_summary(t, m) for t, m in zip(texts, marginals, strict=True)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(trees.score(table)), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), ended("text").alias("text")).mapInArrow(run, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and spans of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    found = scored(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), labels.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
