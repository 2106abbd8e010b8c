"""Words of many texts at once, as numpy arrays over the bytes of Arrow batches.

A word is a run of ASCII letters, digits and bytes above 127; ASCII letters
are folded to lower case. Each word becomes one 64-bit hash, computed from
prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_FOLDED = np.zeros(256, np.uint8)
for _ranges in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _FOLDED[slice(*_ranges)] = np.arange(*_ranges)
_FOLDED[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


_POWER = _powers(_MULTIPLIER, CHUNK_BYTES + 8)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 1 << 64), CHUNK_BYTES + 8)


def ended(text: Column | str) -> Column:
    """A text as the functions here take it: never null, and closed by a line end."""
    return F.concat(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit("\n"))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the row after the last, the run's bytes and the
    texts' offsets in them. A longer text is a run of its own.
    """
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, prefix: int = 0) -> tuple[np.ndarray, ...]:
    """Start, end and hash of every word; with ``prefix``, also the hash of its first bytes.

    Long texts are worked through in pieces that end between words, so the
    wide temporary arrays keep a fixed size.
    """
    found, start = [], 0
    while start < len(data):
        end = min(len(data), start + CHUNK_BYTES)
        if end < len(data):
            gaps = np.flatnonzero(_FOLDED[data[start:end]] == 0)
            end = start + int(gaps[-1]) + 1 if len(gaps) else end
        found.append([x + start if i < 2 else x for i, x in enumerate(_piece(data[start:end], prefix))])
        start = end
    if not found:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64)) + (np.zeros(0, np.uint64),) * (1 + bool(prefix))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which `between` hashes any run of bytes; for at most ``CHUNK_BYTES`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _POWER[:len(data)], out=sums[1:])
    return sums


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes from ``starts`` to before ``ends``."""
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts])


def _piece(data: np.ndarray, prefix: int) -> list[np.ndarray]:
    folded = _FOLDED[data]
    edges = np.flatnonzero(np.diff((folded != 0).view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    sums = prefix_sums(folded)
    out = [starts, ends, between(sums, starts, ends)]
    if prefix:
        out.append(between(sums, starts, np.minimum(ends, starts + prefix)))
    return out


def _crc_table() -> np.ndarray:
    """Effect of each byte value on a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC_TABLE = _crc_table()
# Longer byte runs are rare and hashed one at a time.
_CRC_TOGETHER = 64


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Unsigned CRC-32 of many runs of bytes; ``before`` holds the CRC-32 of what stands before each run."""
    before = np.zeros(len(starts), np.uint32) if before is None else before
    sizes = np.minimum(ends - starts, _CRC_TOGETHER + 1).astype(np.uint16)
    order = np.argsort(_CRC_TOGETHER + 1 - sizes, kind="stable")
    first, register = starts[order], ~before[order]
    longer = len(sizes) - np.cumsum(np.bincount(sizes, minlength=_CRC_TOGETHER + 2))
    for at in range(_CRC_TOGETHER):
        n = int(longer[at])
        if not n:
            break
        register[:n] = _CRC_TABLE[(register[:n] ^ data[first[:n] + at]) & 255] ^ register[:n] >> 8
    out = np.empty(len(starts), np.uint32)
    out[order] = ~register
    for i in np.flatnonzero(sizes > _CRC_TOGETHER).tolist():
        out[i] = zlib.crc32(data[starts[i]:ends[i]], int(before[i]))
    return out


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed 64-bit integers."""
    return x.view(np.int64)
