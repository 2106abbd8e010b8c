"""Benchmark passages in documents, verbatim or reworded, by their telling words.

Documents are read in windows of 128 words, each beginning 32 words after the
one before. A passage that keeps enough of a benchmark item's words must keep some of any large part of them, so
the item's rarer words are enough to find every window that can hold it. Such windows
are compared with the item word by word: by longest common subsequence, and
where that leaves doubt also by the item's answer, its last sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.words import chunks, ended, words

STEP_WORDS = 32
STEPS = 4
# Benchmark items in one index. A larger benchmark is searched in several passes over the documents.
ITEMS_PER_INDEX = 4000
SAME, DOUBTFUL, ANSWERED = 0.8, 0.6, 0.6
ANSWER_WORDS = 8
# Share of an item's words that a window must have among the looked-up ones. More turns more windows away, but looks up commoner words.
TELLING = 0.1
_SLOTS = 1 << 20


@dataclass
class Terms:
    """Sorted hashes of the benchmark's words, with a table that turns most other words away."""

    hashes: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Terms:
        slots = np.zeros(_SLOTS, bool)
        slots[(hashes & np.uint64(_SLOTS - 1)).astype(np.int64)] = True
        return cls(hashes, slots)

    def find(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known words, and their terms."""
        at = np.flatnonzero(self.slots[(found & np.uint64(_SLOTS - 1)).astype(np.int64)]) if len(self.hashes) else np.zeros(0, np.int64)
        term = np.searchsorted(self.hashes, found[at])
        term[term == len(self.hashes)] = 0
        known = self.hashes[term] == found[at] if len(at) else np.zeros(0, bool)
        return at[known], term[known]


@dataclass
class Item:
    item_id: int
    words: np.ndarray
    answer: np.ndarray


def _steps(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First step of each text, given where its words begin, and the step of every word."""
    sizes = np.diff(bounds)
    first = np.concatenate([[0], np.cumsum(-(-sizes // STEP_WORDS))])
    return first, np.repeat(first[:-1], sizes) + (np.arange(bounds[-1] - bounds[0]) - np.repeat(bounds[:-1] - bounds[0], sizes)) // STEP_WORDS


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row, _, data, offsets in chunks(batch.column(batch.num_columns - 1)):
            starts, _, hashes = words(data)
            yield batch, row, hashes, np.searchsorted(starts, offsets)


def items_of(rows: list) -> list[Item]:
    """Benchmark items, long ones cut into passages; an item under five words is no evidence and is left out."""
    out = []
    for item_id, text in rows:
        hashes = words(np.frombuffer((text or "").encode(), np.uint8))[2]
        sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n", text or "") if re.search(r"\w", s)]
        answer = words(np.frombuffer(sentences[-1].encode(), np.uint8))[2] if sentences else hashes
        answer = answer if len(answer) >= ANSWER_WORDS else hashes[-ANSWER_WORDS:]
        pieces = np.array_split(hashes, -(-len(hashes) // (2 * STEP_WORDS)) or 1)
        out += [Item(item_id, piece, answer if i == len(pieces) - 1 else piece) for i, piece in enumerate(pieces) if len(piece) >= 5]
    return out


def _frequencies(docs: DataFrame, terms: Terms) -> np.ndarray:
    """How often the documents have each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms.hashes), np.int64)
        for _, _, hashes, _ in _texts(batches):
            counts += np.bincount(terms.find(hashes)[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])

    out = np.zeros(len(terms.hashes), np.int64)
    for term, n in docs.select(ended("text").alias("text")).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    masks: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        masks[x] = masks.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        if hit := row & masks.get(x, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _leaked(item: Item, passage: np.ndarray) -> float:
    """Share of the item's words that the passage has in order; 0 if that is no evidence.

    In doubt, they must stand within twice the item's length, as common words strewn over a longer text are no rewording.
    """
    if sum(map(set(passage.tolist()).__contains__, item.words.tolist())) < DOUBTFUL * len(item.words):
        return 0.0
    share, reach = common_words(item.words, passage) / len(item.words), 2 * len(item.words)
    if share >= SAME:
        return share
    if share >= DOUBTFUL and common_words(item.answer, passage) >= ANSWERED * len(item.answer):
        for begin in range(max(1, len(passage) - reach + 1)):
            part = passage[begin:begin + reach]
            if common_words(item.words, part) >= DOUBTFUL * len(item.words) and common_words(item.answer, part) >= ANSWERED * len(item.answer):
                return share
    return 0.0


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` of the item's words, for every item that a document holds.

    Null and empty texts hold nothing, nor does an empty benchmark leak. Repeated rows give repeated results.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    passes = -(-rows.count() // ITEMS_PER_INDEX)
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double")
    for i in range(passes):
        items = items_of(sorted(map(tuple, rows.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()), key=str))
        if items:
            out = out.union(_search(docs, items)) if i else _search(docs, items)
    return out


@dataclass
class Index:
    """Benchmark items by their telling words.

    ``entries`` are the items of every term, with how often each has it; those of a term begin at its place in
    ``begins``. ``needed`` is how many of an item's telling words a window must have.
    """

    items: list[Item]
    terms: Terms
    begins: np.ndarray
    entries: np.ndarray
    needed: np.ndarray

    def windows(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First steps of the windows that have enough of an item's telling words, and the items."""
        at, term = self.terms.find(hashes)
        steps, n = int(_steps(bounds)[0][-1]), len(self.items)
        step, term = np.divmod(np.unique(_steps(bounds)[1][at] * len(self.begins) + term), len(self.begins))
        size = self.begins[term + 1] - self.begins[term]
        entry = np.repeat(self.begins[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
        item, times = self.entries[entry].T
        had = np.bincount(np.repeat(step, size) * n + item, times, (steps + STEPS - 1) * n).astype(np.float32).reshape(-1, n)
        return np.nonzero(sum(had[i:i + steps] for i in range(STEPS)) >= self.needed)

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], float]:
        """Item ids that each text holds, with the share of the item's words."""
        first, found = _steps(bounds)[0], {}
        windows, items = self.windows(hashes, bounds)
        for w, text, i in zip(windows.tolist(), (np.searchsorted(first, windows, "right") - 1).tolist(), items.tolist(), strict=True):
            key = (text, self.items[i].item_id)
            if found.get(key, 0) < 1:
                begin = bounds[text] + (w - first[text]) * STEP_WORDS
                found[key] = max(found.get(key, 0), _leaked(self.items[i], hashes[begin:min(bounds[text + 1], begin + STEPS * STEP_WORDS)]))
        return {key: share for key, share in found.items() if share}


def index_of(docs: DataFrame, items: list[Item]) -> Index:
    terms = Terms.of(np.unique(np.concatenate([x.words for x in items])))
    frequency, entries, needed = _frequencies(docs, terms), [], []
    for i, item in enumerate(items):
        own, times = np.unique(terms.find(item.words)[1], return_counts=True)
        order = np.argsort(frequency[own], kind="stable")
        spare = len(item.words) - int(np.ceil(DOUBTFUL * len(item.words) - 1e-9))  # words that a passage may lack
        last = int(np.searchsorted(np.cumsum(times[order]), spare + max(1, TELLING * len(item.words))))
        telling = order[:last + 1]
        entries.append(np.stack([own[telling], np.full(len(telling), i), times[telling]], 1))
        needed.append(times[telling].sum() - spare)
    table = np.concatenate(entries)
    table = table[np.argsort(table[:, 0], kind="stable")]
    kept, begins = np.unique(table[:, 0], return_index=True)
    return Index(items, Terms.of(terms.hashes[kept]), np.append(begins, len(table)), table[:, 1:], np.array(needed))


def _search(docs: DataFrame, items: list[Item]) -> DataFrame:
    index = index_of(docs, items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, hashes, bounds in _texts(batches):
            found = index.search(hashes, bounds)
            ids = batch.column(0).take(pa.array([row + text for text, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([i for _, i in found], pa.int64()), pa.array(list(found.values()), pa.float64())], ["doc_id", "item_id", "share"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), ended("text").alias("text")).mapInArrow(run, "doc_id long, item_id long, share double")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = leaks(docs.select("doc_id", "text"), benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
