"""Near-duplicate documents by order-sensitive MinHash and banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it
has occurred before, so that repetition counts. A sketch keeps the few
shingles with the smallest hashes and the order in which the text has them;
texts that are alike under small edits agree in some sketch. Texts that share
a sketch are aligned within a band, and stay linked if the shingles that the
alignment keeps are at least 0.8 of all shingles of both.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.components import components
from smeltery.llm.words import chunks, ended, mix, signed, words
from smeltery.session import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
KEPT_PER_SKETCH = 6
# Texts of each sketch that meet all others in one turn, and how many times as many do in the next.
LEADERS = 32
# Most leaders, and most other texts, that are compared in one place.
TILE = 256
_SEEDS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words; of all words if there are fewer."""
    k = min(SHINGLE_WORDS, len(hashes))
    total = np.zeros(len(hashes) - k + 1 if k else 0, np.uint64)
    for i in range(k):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[i:len(hashes) - k + 1 + i]
    return mix(total)


def sketch(parts: np.ndarray, sketches: int = SKETCHES, kept: int = KEPT_PER_SKETCH) -> np.ndarray:
    """One hash per sketch over its smallest labelled shingles in text order."""
    order = np.argsort(parts, kind="stable")
    ranked = parts[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not fresh.all():
        at = np.arange(len(parts))
        label = np.empty(len(parts), np.uint64)
        label[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
        parts = parts ^ mix(label * np.uint64(0xA0761D6478BD642F))
    kept, out = min(kept, len(parts)), []
    for seeds in np.array_split(_SEEDS[:sketches], min(sketches, 1 + sketches * len(parts) // (1 << 19))):
        ranks = (parts ^ seeds[:, None]) * np.uint64(0xD6E8FEB86659FD93)
        ranks ^= ranks >> np.uint64(32)
        ranks *= np.uint64(0xD6E8FEB86659FD93)
        picked = parts[np.sort(np.argpartition(ranks, kept - 1, axis=1)[:, :kept], axis=1)]
        total = seeds.copy()
        for i in range(kept):
            total = total * np.uint64(0xC2B2AE3D27D4EB4F) + picked[:, i]
        out.append(mix(total))
    return np.concatenate(out)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text's words, its number of shingles and its sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, counts, rows = [], [], []
            for _, _, data, offsets in chunks(batch.column(1)):
                starts, _, hashes = words(data)
                bounds = np.searchsorted(starts, offsets)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = hashes[a:b]
                    digests.append(blake2b(own, digest_size=16).digest())
                    parts = shingles(own)
                    counts.append(len(parts))
                    rows.append(sketch(parts) if b - a >= SHINGLE_WORDS else np.zeros(0, np.uint64))
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            flat = signed(np.concatenate(rows)) if rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "digest", "n", "sketches"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), ended("text").alias("text")).where("doc_id is not null").mapInArrow(
        run, "doc_id long, digest binary, n long, sketches array<long>")


def kept_shingles(a: np.ndarray, b: np.ndarray, least: int) -> int:
    """Length of the longest common subsequence within the band that ``least`` allows.

    If ``least`` shingles are common, no common pair lies further apart than the
    shingles that either side has beyond them, so the band loses nothing.
    The part that both begin with, and the part that both end with, need no search.
    """
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head:][::-1] != b[len(b) - short + head:][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    spare = least - head - tail
    below, above = len(a) - spare, len(b) - spare
    places = defaultdict(list)
    for j, x in enumerate(b.tolist()):
        places[x].append(j)
    ends: list[int] = []
    for i, x in enumerate(a.tolist()):
        for j in reversed(places.get(x, ())):
            if -below <= j - i <= above:
                at = bisect_left(ends, j)
                ends[at:at + 1] = [j]
    return head + tail + len(ends)


def _shingled(column: pa.Array) -> list[np.ndarray]:
    """Shingles of each text of a column."""
    out = []
    for _, _, data, offsets in chunks(column):
        starts, _, hashes = words(data)
        bounds = np.searchsorted(starts, offsets)
        out += [shingles(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def _least(a: int, b: int) -> int:
    """Shingles that texts of these sizes must have in common to be alike."""
    return int(np.ceil(SIMILARITY / (1 + SIMILARITY) * (a + b) - 1e-9))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), ended("text").alias("text"))
    return texts.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def alike(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Align the texts of ``(a, b)`` pairs: the pairs with ``alike`` true or false."""
    pairs = checkpoint(pairs)
    texts = _texts(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = []
            for x, y in zip(*map(_shingled, batch.columns[2:]), strict=True):
                least = _least(len(x), len(y))
                verdicts.append(min(len(x), len(y)) >= least and kept_shingles(x, y, least) >= least)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(verdicts, pa.bool_())], ["a", "b", "alike"])

    first = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return first.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long, alike boolean")


def links_within(parts: list[np.ndarray], classes: np.ndarray, leads: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the classes of texts, from comparing each leader with all texts of other classes.

    Texts that a link has joined count as one class from then on. Only texts
    that have enough of the leader's shingles in any order are aligned.
    """
    classes, sizes, out = classes.copy(), np.array([len(x) for x in parts]), []
    for i in np.flatnonzero(leads).tolist():
        others = np.flatnonzero((classes != classes[i]) & (np.minimum(sizes, sizes[i]) >= SIMILARITY * np.maximum(sizes, sizes[i]) - 1e-9))
        if not len(others):
            continue
        own = np.sort(parts[i])
        found = np.concatenate([parts[j] for j in others])
        held = own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found
        common = np.add.reduceat(held, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        for j, n in zip(others.tolist(), common.tolist(), strict=True):
            least = _least(len(parts[i]), len(parts[j]))
            if n >= least and classes[i] != classes[j] and kept_shingles(parts[i], parts[j], least) >= least:
                out.append((i, j))
                classes[classes == classes[j]] = classes[i]
    return out


def led_links(buckets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between each bucket's leaders and its members of other classes.

    ``buckets`` has ``bucket``, ``members``, ``leaders`` (about how many lead), ``doc_id``, ``class_id`` and ``leads``. A large bucket is
    cut into tiles of some leaders and some members, so no task holds all of it.
    """
    across, down = F.ceil(F.col("members") / TILE), F.ceil(F.col("leaders") / TILE)
    place = F.xxhash64("doc_id")
    whole = F.col("members") <= TILE  # the members hold their leaders then
    members = buckets.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), down - 1)).alias("i"), F.pmod(place, across).alias("j"), "doc_id", "class_id", (F.col("leads") & whole).alias("leads"))
    leaders = buckets.where(F.col("leads") & ~whole).select("bucket", F.pmod(place, down).alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), across - 1)).alias("j"), "doc_id", "class_id", "leads")

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids = tile["doc_id"].to_numpy()
        parts = [x for column in tile["text"].chunks for x in _shingled(column)]
        found = np.array(links_within(parts, tile["class_id"].to_numpy(), tile["leads"].to_numpy()), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return members.union(leaders).join(_texts(docs, buckets), "doc_id").groupBy("bucket", "i", "j").applyInArrow(run, "a long, b long")


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents that links connect.

    Copies (texts with the same words) are set aside first and rejoin their
    representative at the end, so a large group of copies costs one row.
    Every text is aligned with the smallest id of each sketch that it shares. Where a sketch then still holds several classes,
    some of its texts lead: they are compared with all members of other classes and leave the sketch. More lead in each turn,
    until no sketch holds two texts of different classes that have not been compared. So texts that are alike cost few
    comparisons, as their classes soon merge; only texts that share a sketch but are not alike are all compared.

    Null and empty texts are copies of each other. Texts under five words are
    alike only if their words are equal. Rows without a doc_id are left out; a repeated
    doc_id is one document. An empty table gives an empty result.
    """
    prints = checkpoint(fingerprints(docs))
    first = prints.groupBy("digest").agg(F.min("doc_id").alias("id"))
    copies = prints.select("doc_id", "digest").join(first, "digest").select("doc_id", "id").distinct()
    own = prints.join(first.select(F.col("id").alias("doc_id"), F.col("digest").alias("of")), "doc_id").where("digest = of")
    buckets = own.select("doc_id", "n", F.explode("sketches").alias("bucket")).distinct()
    buckets = checkpoint(buckets)
    heads = buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.min(F.struct("doc_id", "n")).alias("head")).where("members > 1")
    met = checkpoint(buckets.join(heads.select("bucket", "members", F.col("head.doc_id").alias("a"), F.col("head.n").alias("a_n")), "bucket").where("doc_id <> a"))
    near = F.least("n", "a_n") >= SIMILARITY * F.greatest("n", "a_n")
    links = checkpoint(alike(met.where(near).select("a", F.col("doc_id").alias("b")).distinct(), docs).where("alike").select("a", "b"))
    joined = components(links)
    left, leaders = met.where("members > 2").select("bucket", "doc_id"), LEADERS
    while True:
        left = left.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("bucket", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        mixed = left.groupBy("bucket").agg(F.count("*").alias("members"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
        leads = F.pmod(F.xxhash64("doc_id", F.lit(leaders)), F.lit(1 << 20)) * F.col("members") < leaders * (1 << 20)
        left = checkpoint(left.join(mixed.select("bucket", "members"), "bucket").select("*", F.least("members", F.lit(leaders)).alias("leaders"), leads.alias("leads")))
        if left.isEmpty():
            return copies.join(joined, "id", "left").select("doc_id", F.coalesce("class_id", "id").alias("class_id"))
        links = checkpoint(led_links(left, docs))
        if not links.isEmpty():
            joined = components(links.union(joined.select("id", "class_id")))
        left, leaders = left.where("not leads").select("bucket", "doc_id"), leaders * LEADERS


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return classes(spark.read.parquet(f"{base_dir}/documents.parquet"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller id.

    Of rows that share a doc_id, one stays. Rows without a doc_id all stay."""
    extra = classes(docs).where("doc_id <> class_id").select("doc_id")
    # Dropping repeated ids needs the partitioning that the join has, so the texts are dealt once.
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("nameless")
    rows = docs.select("doc_id", nameless, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "nameless"]).select("row.*")
