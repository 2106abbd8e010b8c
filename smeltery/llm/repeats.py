"""Passages that occur more than once in a corpus, found in suffix order and cut out.

A string of ``LENGTH`` bytes that occurs twice is a repeat. All strings of a text
are dealt by their smallest hash of ``SEED`` bytes: equal strings have equal seeds,
and neighbouring strings mostly share theirs, so a text becomes a few sections, each
with the strings of one seed. Sections that are equal as a whole are repeats without
a closer look. Where unlike sections share a seed, or a section holds its seed twice, their text is brought together and
its suffixes are sorted; the previous and the next smaller position in suffix
order lead from each string to its earlier copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.groups import parts, whole_groups
from smeltery.llm.words import CHUNK_BYTES, between, chunks, prefix_sums, signed
from smeltery.session import checkpoint

LENGTH = 200
SEED = 32
# Most strings of a section.
SECTION = 2048
# Bytes of unlike sections of one seed whose suffixes are sorted in one place; beyond, their strings are counted by hash.
SORTED_BYTES = 1 << 20
_PLACE = ["doc_id", "version"]
_PLACE_BITS = np.uint64(CHUNK_BYTES - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def sections_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sections of the texts that lie in ``data``: text, start in it, number of strings, seed, hash of all bytes, and whether the seed occurs in it twice."""
    out = []
    for first in range(0, max(len(data) - length, 0) + 1, CHUNK_BYTES - length + 1):
        part = data[first:first + CHUNK_BYTES]
        if len(part) < length:
            break
        sums, seed = prefix_sums(part), min(SEED, length)
        at = np.arange(len(part) - seed + 1)
        hashes, places = between(sums, at, at + seed), at.astype(np.uint64)
        # The place in the low bits finds the first and the last seed of each string.
        left = (sliding_least(hashes & ~_PLACE_BITS | places, length - seed + 1) & _PLACE_BITS).astype(np.int64)
        right = (~sliding_least(hashes & ~_PLACE_BITS | ~places & _PLACE_BITS, length - seed + 1) & _PLACE_BITS).astype(np.int64)
        least = hashes[left]
        text = np.searchsorted(offsets, first + at[:len(least)], "right") - 1
        own = np.flatnonzero(first + at[:len(least)] + length <= offsets[text + 1])
        if not len(own):
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(own) != 1) | (np.diff(text[own]) != 0) | (least[own[1:]] != least[own[:-1]])]))
        sizes = np.diff(np.append(new, len(own)))
        pieces = -(-sizes // SECTION)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(own[new], pieces) + nth * SECTION
        sizes = np.minimum(np.repeat(sizes, pieces) - nth * SECTION, SECTION)
        out.append((text[starts], first + starts - offsets[text[starts]], sizes, least[starts], between(sums, starts, starts + sizes - 1 + length), left[starts] != right[starts + sizes - 1]))
    if not out:
        return (*(np.zeros(0, np.int64),) * 3, *(np.zeros(0, np.uint64),) * 2, np.zeros(0, bool))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def sections(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``version``, ``start``, ``strings``, ``seed``, ``body`` and ``twice`` of every section."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column(2)):
                text, start, strings, seed, body, twice = sections_of(data, offsets, length)
                places = [batch.column(c).take(pa.array(first + text)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*places, pa.array(start), pa.array(strings), pa.array(signed(seed)), pa.array(signed(body)), pa.array(twice)], [*_PLACE, "start", "strings", "seed", "body", "twice"])

    return texts.mapInArrow(run, "doc_id long, version int, start long, strings long, seed long, body long, twice boolean")


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of the ``length`` bytes that begin there, and the rank of each position; equal strings have equal ranks.

    Ranks of short strings are joined to ranks of ones up to twice as long. Both ranks and the position fit into one number, so that sorting moves no other data.
    """
    n, done = len(data), min(5, length)
    if n > 1 << 21:
        raise ValueError("too many positions for one sort")
    padded = np.concatenate([data, np.zeros(done, np.uint8)])
    value = np.zeros(n, np.uint64)
    for i in range(done):
        value = value << np.uint64(8) | padded[i:n + i]
    bits = np.uint64(21)
    while True:
        value = np.sort(value << bits | np.arange(n, dtype=np.uint64))
        order = (value & np.uint64((1 << 21) - 1)).astype(np.int64)
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.diff(value >> bits, prepend=value[:1] >> bits) != 0)
        if done == length:
            return order, rank
        step = min(done, length - done)
        value, done = rank << bits | np.concatenate([rank[step:], np.zeros(min(step, n), np.uint64)]), done + step


def smaller_before(positions: np.ndarray) -> np.ndarray:
    """Index of the last smaller value before each value, or -1."""
    found = np.arange(-1, len(positions) - 1)
    left = np.arange(len(positions))
    while len(left):
        left = left[(found[left] >= 0) & (positions[found[left]] > positions[left])]
        found[left] = found[found[left]]
    return found


def earlier_copies(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of the strings at ``starts``, the position of an earlier equal one among them, or -1.

    The longest factor that a position has in common with an earlier one is met at the previous or the next smaller
    position in suffix order. It has ``length`` bytes at least if the ranks are equal.
    """
    order, rank = suffix_order(data, length)
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = order[wanted[order]]
    before, after = smaller_before(order), len(order) - 1 - smaller_before(order[::-1])[::-1]
    copy = np.full(len(data), -1)
    for at in (before, after):
        known = np.flatnonzero((at >= 0) & (at < len(order)))
        known = known[rank[order[at[known]]] == rank[order[known]]]
        copy[order[known]] = order[at[known]]
    return copy[starts]


def _runs(section: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Section, first offset and size of runs of neighbouring offsets."""
    new = np.flatnonzero(np.concatenate([[True], (np.diff(section) != 0) | (np.diff(offset) != 1)])) if len(section) else np.zeros(0, np.int64)
    return section[new], offset[new], np.diff(np.append(new, len(section)))


def _found(rows: pa.Table, section: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    section, offset, strings = _runs(section, offset)
    at = pa.array(section)
    return pa.RecordBatch.from_arrays([rows[c].combine_chunks().take(at) for c in _PLACE] + [pa.array(rows["start"].to_numpy()[section] + offset), pa.array(strings)], [*_PLACE, "start", "strings"])


def _strings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Section and offset of every string of the sections, and where the sections' bytes begin."""
    strings = rows["strings"].to_numpy()
    section = np.repeat(np.arange(len(strings)), strings)
    return section, np.arange(len(section)) - (np.cumsum(strings) - strings)[section], strings


def sorted_repeats(cut: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeats among the sections of each seed, by suffix order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, 1):
            for first, last in parts(bounds, table["strings"].to_numpy() + length, SORTED_BYTES):
                rows = table.slice(first, last - first)
                section, offset, strings = _strings(rows)
                data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
                begin = np.cumsum(strings + length - 1) - (strings + length - 1)
                starts = begin[section] + offset
                copy = earlier_copies(data, starts, length)
                repeated = np.zeros(len(data), bool)
                repeated[starts[copy >= 0]] = True
                if not keep_first:
                    repeated[copy[copy >= 0]] = True
                hit = repeated[starts]
                yield _found(rows, section[hit], offset[hit])

    order = ["seed", *_PLACE, "start"]
    return cut.select(*order, "strings", "bytes").repartition("seed").sortWithinPartitions(*order).mapInArrow(run, "doc_id long, version int, start long, strings long")


def counted_repeats(cut: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeats among sections whose seed is too common to bring them together: each string's halves are hashed, and the hashes counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for first in range(0, len(rows), 256):
                part = rows.slice(first, 256)
                section, offset, strings = _strings(part)
                sums = [prefix_sums(np.frombuffer(x, np.uint8)) for x in part["bytes"].to_pylist()]
                halves = []
                for a, b in ((0, length // 2), (length // 2, length)):
                    halves.append(np.concatenate([between(s, np.arange(a, a + n), np.arange(b, b + n)) for s, n in zip(sums, strings.tolist(), strict=True)]))
                at = pa.array(section)
                yield pa.RecordBatch.from_arrays([*(pa.array(signed(x)) for x in halves), *(part[c].combine_chunks().take(at) for c in _PLACE), pa.array(part["start"].to_numpy()[section] + offset)], ["left", "right", *_PLACE, "start"])

    strings = cut.select(*_PLACE, "start", "strings", "bytes").mapInArrow(run, "left long, right long, doc_id long, version int, start long")
    place = F.struct(*_PLACE, "start")
    several = strings.groupBy("left", "right").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    found = strings.join(several, ["left", "right"])
    return (found.where(place != F.col("first")) if keep_first else found).select(*_PLACE, "start", F.lit(1).cast("long").alias("strings"))


def _cut(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` sections."""
    lists = wanted.groupBy(*_PLACE).agg(F.collect_list(F.struct("start", "strings", "seed", "common")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column(3)
            row, flat = pc.list_parent_indices(cuts), cuts.flatten()
            begin, strings = (flat.field(i).to_numpy() for i in (0, 1))
            texts = batch.column(2).cast(pa.binary())
            found, last, own = [], -1, b""
            for i, a, b in zip(row.to_pylist(), begin.tolist(), (begin + strings + length - 1).tolist(), strict=True):
                if i != last:
                    last, own = i, texts[i].as_py()
                found.append(own[a:b])
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(row) for c in (0, 1)), *(flat.field(i) for i in range(4)), pa.array(found, pa.binary())], [*_PLACE, "start", "strings", "seed", "common", "bytes"])

    return texts.join(lists, _PLACE).select(*_PLACE, "text", "cuts").mapInArrow(run, "doc_id long, version int, start long, strings long, seed long, common boolean, bytes binary")


def repeated_strings(texts: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Runs of repeated strings: ``doc_id``, ``version``, ``start`` of the first string and the number of ``strings``.

    With ``keep_first``, a string's first occurrence by doc_id and position isn't listed.
    """
    every = sections(texts, length)
    shared = every.groupBy("seed").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice").select("seed")
    known = checkpoint(every.join(shared, "seed", "left_semi"))
    place = F.struct(*_PLACE, "start", "strings")
    bodies = checkpoint(known.groupBy("seed", "body").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.max("twice").alias("twice")))
    copies = known.join(bodies.where("n > 1").select("seed", "body", "first"), ["seed", "body"])
    whole = (copies.where(place != F.col("first")) if keep_first else copies).select(*_PLACE, "start", "strings")
    unlike = bodies.groupBy("seed").agg(F.count("*").alias("n"), F.sum(F.col("first.strings") + length).alias("size"), F.max("twice").alias("twice")).where("n > 1 or twice")
    wanted = bodies.select("seed", "first.*").join(unlike.select("seed", (F.col("size") > SORTED_BYTES).alias("common")), "seed")
    cut = _cut(texts, wanted, length)
    return whole.union(sorted_repeats(cut.where("not common"), length, keep_first)).union(counted_repeats(cut.where("common"), length, keep_first))


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Every document without the bytes that repeated strings cover: ``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are taken as UTF-8 bytes, so a cut may fall inside a character. All copies of a string go, or with
    ``keep_first`` all but the first. Strings are compared on the given texts, not on what is left, and never reach across
    documents. A null text is empty. Each row is a document of its own; rows with the same id and text lose the
    same bytes, and with ``keep_first`` count as one. An empty table gives an empty result.
    """
    # The version is a hash of the text, and odd if there is no doc_id. All joins take the same columns of the texts, so Spark deals the texts once.
    version = F.hash("text").bitwiseAND(-2).bitwiseOR(F.col("doc_id").isNull().cast("int"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), version.alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_strings(texts, length, keep_first).groupBy(*_PLACE).agg(F.collect_list(F.struct("start", "strings")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, counts = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                data = np.frombuffer(text.as_py(), np.uint8)
                sizes.append(len(data))
                if not spans.is_valid:
                    kept.append(text.as_py())
                    counts.append(0)
                    continue
                start, strings = (spans.values.field(i).to_numpy() for i in (0, 1))
                depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + strings + length - 1, minlength=len(data) + 1)
                covered = np.cumsum(depth)[:-1] > 0
                kept.append(data[~covered].tobytes())
                counts.append(int(np.count_nonzero(np.diff(covered, prepend=False) & covered)))
            left = np.array(list(map(len, kept)), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(np.array(sizes, np.int64) - left), pa.array(counts, pa.int64())],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(spans, _PLACE, "left").select(F.when(F.col("version") % 2 == 0, F.col("doc_id")).alias("doc_id"), "text", "spans").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document occurs elsewhere, and a digest of the rest."""
    cut = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
