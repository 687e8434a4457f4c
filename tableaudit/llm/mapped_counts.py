"""Counts of 64-bit keys over a whole corpus, kept as sorted arrays that workers map into memory.

Tasks count the keys of the rows they read and send each *part* of the key space one packed
block. One task a part merges its blocks and writes sorted arrays into the cluster's shared
folder, from which any worker looks keys up without loading a part as a whole. Files are
written under another name first, so a task that runs again replaces them by equal ones.

The shared folder must be mounted on every worker, since only files can be mapped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tableaudit.sources.scratch import new_run_dir

BLOCKS = "part int, keys binary, counts binary"
#: Keys a task holds before it counts and sends them.
HELD_KEYS = 1 << 21


def shared_folder(spark: SparkSession, name: str, *inside: str) -> str:
    """A new folder with the folders ``inside`` on the shared storage, as a path that Python can open."""
    scheme, _, path = new_run_dir(spark, name).rpartition("://")
    path = path.removeprefix("file:")
    if scheme not in ("", "file"):
        raise RuntimeError(f"spark.checkpoint.dir must be a mounted folder to map files from it, not {scheme}://")
    for folder in inside or ("",):
        os.makedirs(os.path.join(path, folder))
    return path


def pack(values: np.ndarray) -> bytes:
    """All numbers' lowest bytes, then their next ones and so on, so that the many zeros lie together and compress."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys by their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def counted_blocks(keys: Iterator[np.ndarray], part_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The keys a task reads, counted and packed by part."""
    held, size = [], 0

    def blocks() -> pa.RecordBatch:
        distinct, counts = np.unique(np.concatenate(held), return_counts=True)
        part = part_of(distinct)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        groups = [g for g in np.split(order, cuts) if len(g)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part[g[0]] for g in groups], pa.int32()),
                pa.array([pack_keys(distinct[g]) for g in groups], pa.binary()),
                pa.array([pack(counts[g]) for g in groups], pa.binary()),
            ],
            names=["part", "keys", "counts"],
        )

    for some in keys:
        held.append(some)
        size += len(some)
        if size >= HELD_KEYS:
            yield blocks()
            held, size = [], 0
    if size:
        yield blocks()


def merged(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and counts of all blocks of one part."""
    keys = np.concatenate([unpack_keys(b) for b in blocks.column("keys").to_pylist()])
    return summed(keys, np.concatenate([unpack(b) for b in blocks.column("counts").to_pylist()]))


def save(folder: str, part: int, **arrays: np.ndarray) -> None:
    for name, array in arrays.items():
        path = os.path.join(folder, f"{name}-{part}")
        written = f"{path}.{uuid.uuid4().hex}"
        array.tofile(written)
        os.replace(written, path)


def mapped(folder: str, part: int, name: str, dtype: type) -> np.ndarray:
    """An array of a part, read from its file as it is used; empty if the part has none."""
    path = os.path.join(folder, f"{name}-{part}")
    if not os.path.exists(path) or not os.path.getsize(path):
        return np.zeros(0, dtype)
    return np.memmap(path, dtype, "r")


def look_up(folder: str, part: np.ndarray, keys: np.ndarray, columns: dict[str, type]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Where each key lies in its part (-1 if nowhere) and its values in ``columns`` (0 if nowhere).

    ``keys`` must ascend. Only one part is mapped at a time.
    """
    place = np.full(len(keys), -1, np.int64)
    values = {name: np.zeros(len(keys), dtype) for name, dtype in columns.items()}
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(rows) and len(stored := mapped(folder, part[rows[0]], "keys", np.uint64)):
            at = np.minimum(np.searchsorted(stored, keys[rows]), len(stored) - 1)
            hit = stored[at] == keys[rows]
            place[rows[hit]] = at[hit]
            for name, dtype in columns.items():
                values[name][rows[hit]] = mapped(folder, part[rows[0]], name, dtype)[at[hit]]
    return place, values
