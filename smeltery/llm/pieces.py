"""SentencePiece encoding and decoding by matching all pieces in a suffix array.

The words of a batch that have not been met before are joined into one text whose
suffixes are sorted. A binary search gives every piece of the vocabulary its
range of suffixes, hence all places where it occurs. These edges, sorted by their
end, are relaxed from left to right: each place has one last piece
that byte-pair merging would leave there, and a piece can follow it if merging
the two together leaves them apart. The ids are those of the vocabulary's own merges.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
# Encoded words that a worker remembers; it starts afresh beyond that.
ROWS = 500
REMEMBERED = 1_000_000
_MARKS = "!#$%&*,.:;?|"


class Vocabulary:
    """Pieces of a byte-pair model with byte fallback, with a space for the mark before words."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = processor.get_piece_size()
        special = [processor.is_control(i) or processor.is_unknown(i) for i in range(n)]
        self.text = [b"" if special[i] else bytes([int(processor.id_to_piece(i)[3:-1], 16)]) if processor.is_byte(i)
                     else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
        self.byte = {self.text[i][0]: np.int32(i).tobytes() for i in range(n) if processor.is_byte(i)}
        self.pieces = {self.text[i].decode(): i for i in range(n) if not special[i] and not processor.is_byte(i)}
        self.score = {piece: processor.get_score(i) for piece, i in self.pieces.items()}
        width = -(-max(map(len, (p.encode() for p in self.pieces))) // 8)
        self.width = width
        self.names = sorted(self.pieces)
        raw = [p.encode() for p in self.names]
        self.sizes = np.array([len(x) for x in raw])
        self.low = np.stack([np.frombuffer(x.ljust(8 * width, b"\x00"), ">u8") for x in raw]).astype(np.uint64)
        self.high = np.stack([np.frombuffer(x.ljust(8 * width, b"\xff"), ">u8") for x in raw]).astype(np.uint64)
        self.ids = [np.int32(self.pieces[x]).tobytes() for x in self.names]
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.characters = {x for x in self.pieces if len(x) == 1}
        self.rare = re.compile("([^" + re.escape("".join(sorted(self.characters))) + "]+)")
        # Text can be cut where no piece goes across: before a run of spaces, at line ends, and between a letter and most marks.
        behind_letter = {b for x in self.pieces for a, b in zip(x, x[1:], strict=False) if a.isalpha()}
        marks = re.escape("".join(x for x in _MARKS if x not in behind_letter) or "\n")
        self.unit = re.compile(rf" *[^ \n](?:[^ \n{marks}]+|(?<![^\W\d_])[{marks}])*| +|\n")

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging by definition: join the best-scored neighbours, the leftmost first, while any can be joined."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives these two pieces again; remembered in `apart`."""
        if len(self.apart) > 4 * REMEMBERED:
            self.apart.clear()
        pair = [self.names[left], self.names[right]]
        found = self.apart[left * len(self.names) + right] = self.merged("".join(pair)) == pair
        return found

    def edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of a piece, sorted by end and then start."""
        padded = np.frombuffer(text + b"\x00" * (8 * self.width), np.uint8)
        eight = np.zeros(len(padded) - 7, np.uint64)
        for i in range(8):
            eight = eight << np.uint64(8) | padded[i:i + len(eight)]
        keys = [eight[8 * i:8 * i + len(text)] for i in range(self.width)]
        order = np.lexsort(keys[::-1])
        ranked = [k[order] for k in keys]

        def place(goal: np.ndarray, after: bool) -> np.ndarray:
            low, high = np.zeros(len(goal), np.int64), np.full(len(goal), len(order))
            while (open_ := low < high).any():
                middle = np.minimum((low + high) // 2, len(order) - 1)
                less, same = np.zeros(len(goal), bool), np.ones(len(goal), bool)
                for i, k in enumerate(ranked):
                    less |= same & (k[middle] < goal[:, i])
                    same &= k[middle] == goal[:, i]
                less |= same & after
                low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
            return low

        first, last = place(self.low, False), place(self.high, True)
        count = last - first
        piece = np.repeat(np.arange(len(count)), count)
        start = order[np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())]
        end = start + self.sizes[piece]
        by_end = np.lexsort((start, end))
        return start[by_end], end[by_end], piece[by_end]

    def learn(self, units: list[str]) -> None:
        """Encode units of text whose characters all have a piece."""
        raw = [u.encode() for u in units]
        text = b"\x00".join(raw) + b"\x00"
        begin = np.cumsum([0, *(len(x) + 1 for x in raw)]).tolist()
        last, origin = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        n = len(self.names)
        for x in begin:
            last[x] = n
        apart, stay_apart = self.apart, self.stay_apart
        for start, end, piece in zip(*(x.tolist() for x in self.edges(text)), strict=True):
            if last[end] < 0 and (before := last[start]) >= 0:
                if before == n or (stays := apart.get(before * n + piece)) or stays is None and stay_apart(before, piece):
                    last[end], origin[end] = piece, start
        ids = self.ids
        for unit, start, end in zip(units, begin[:-1], (x - 1 for x in begin[1:]), strict=True):
            found = []
            while end > start:
                found.append(ids[last[end]])
                end = origin[end]
            self.known[unit] = b"".join(reversed(found))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids begin and end. An empty text has none."""
        split = [self.unit.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        block, size, rare = [], 0, []
        for unit in sorted(set(chain.from_iterable(split)).difference(self.known)):
            if self.characters.issuperset(unit):
                block.append(unit)
                size += len(unit)
                if size > 1 << 19:
                    self.learn(block)
                    block, size = [], 0
            else:
                rare.append(unit)
        runs = [self.rare.split(unit) for unit in rare]
        block += sorted({x for parts in runs for x in parts[::2] if x}.difference(self.known, block))
        if block:
            self.learn(block)
        for unit, parts in zip(rare, runs, strict=True):  # characters without a piece become bytes
            self.known[unit] = b"".join(self.known[x] if i % 2 == 0 else b"".join(self.byte[y] for y in x.encode("utf-8", "replace")) for i, x in enumerate(parts) if x)
        found = [b"".join(map(self.known.__getitem__, units)) for units in split]
        return np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *(len(x) // 4 for x in found)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_loaded: dict[str, Vocabulary] = {}


def vocabulary(key: str, model: Broadcast) -> Vocabulary:
    """The vocabulary, set up once per worker together with what it has encoded."""
    if key not in _loaded:
        _loaded[key] = Vocabulary(model.value)
    return _loaded[key]


def encoded(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces`` and ``intact``: whether decoding the pieces gives the text again.

    ``folder`` holds the vocabulary, by default the one in TOKENIZER_DIR. A null or empty text has no pieces. A
    mark "▁" within a text is kept as itself, not taken for a space.
    """
    model = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    key = f"{MODEL_FILE}-{zlib.crc32(shared.value)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(key, shared)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                texts = [x or "" for x in part.column(1).to_pylist()]
                ids, ends = words.encode(texts)
                intact = [words.decode(ids[a:b]) == t for a, b, t in zip(ends, ends[1:], texts, strict=False)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(intact, pa.bool_())],
                                                 ["doc_id", "n_pieces", "pieces", "intact"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_pieces long, pieces array<int>, intact boolean")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded(spark.read.parquet(f"{base_dir}/documents.parquet"))
