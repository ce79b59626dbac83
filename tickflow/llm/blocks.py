"""Large sets of keyed numbers as list columns: far fewer rows to move than one for each number."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def part_count(spark: SparkSession) -> int:
    """Parts of the key space: some for each shuffle partition."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def dealt(parts: int, names: Sequence[str], keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part that has keys: ``part`` and a list column for the keys and each column."""
    part = (((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    sizes = np.bincount(part, minlength=parts)
    full = np.flatnonzero(sizes)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes[full])]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32())] + [pa.ListArray.from_arrays(offsets, pa.array(c[order]))
                                        for c in (keys.view(np.int64), *columns)], ["part", *names])


def gathered(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray] | None:
    """The list columns of all rows, each as one array; None without rows."""
    blocks = [[c.flatten().to_numpy(zero_copy_only=False) for c in b.columns[1:]] for b in batches if b.num_rows]
    return [np.concatenate(c) for c in zip(*blocks)] if blocks else None


def held_by_several(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys that at least two owners have, once for each owner, and the number of owners."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(keys) > 1 else order[:0]
    order = order[np.lexsort((owners[order], keys[order]))]
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    order = order[new]
    _, which, counts = np.unique(keys[order], return_inverse=True, return_counts=True)
    held = counts[which] if len(order) else counts
    return order[held > 1], held[held > 1]
