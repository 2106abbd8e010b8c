"""Groups of rows that stand together in a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, limit: int = 1 << 22) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of whole groups of about ``limit`` bytes, and the offsets of the groups in them.

    The rows come sorted by their first ``keys`` columns. Only a group that is larger makes a larger run.
    """
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(t.nbytes for t in held) >= limit:
            rows = pa.concat_tables(held).combine_chunks()
            bounds = _bounds(rows, keys)
            if len(bounds) > 2:
                yield rows.slice(0, bounds[-2]), bounds[:-1]
            held = [rows.slice(bounds[-2]).combine_chunks()]
    if held:
        rows = pa.concat_tables(held).combine_chunks()
        if len(rows):
            yield rows, _bounds(rows, keys)


def _bounds(rows: pa.Table, keys: int) -> np.ndarray:
    new = np.zeros(max(len(rows) - 1, 0), bool)
    for column in rows.columns[:keys]:
        new |= pc.not_equal(column.slice(1), column.slice(0, len(rows) - 1)).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])


def parts(bounds: np.ndarray, sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """First row and end of runs of whole groups whose rows' ``sizes`` add up to ``limit`` at most; a larger group is a run of its own."""
    total, group = np.concatenate([[0], np.cumsum(sizes)])[bounds], 0
    while group < len(bounds) - 1:
        last = max(group + 1, int(np.searchsorted(total, total[group] + limit, "right")) - 1)
        yield int(bounds[group]), int(bounds[last])
        group = last
