"""Rows that share a key, read as arrays from sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The columns of the sorted rows, cut only where the key changes. All columns are numbers without nulls."""
    held: list[dict[str, np.ndarray]] = []

    def joined() -> dict[str, np.ndarray]:
        return {c: np.concatenate([h[c] for h in held]) for c in held[0]}

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
        changes = np.flatnonzero(np.diff(rows[key])) + 1
        cut = int(changes[-1]) if len(changes) else 0
        if held and rows[key][0] != held[-1][key][-1] and not cut:
            yield joined()
            held = []
        if cut:
            held.append({c: v[:cut] for c, v in rows.items()})
            yield joined()
            held = []
        held.append({c: v[cut:] for c, v in rows.items()})
    if held:
        yield joined()


def run_starts(keys: np.ndarray) -> np.ndarray:
    """For each row, the index of the first row with its key."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
