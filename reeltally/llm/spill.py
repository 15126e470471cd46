"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files stored alongside Spark's own and removed when the task ends. They are never
shared between tasks, so a task retried on another executor simply starts from scratch.
"""

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO, NamedTuple

import numpy as np


def open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file on the executor's spill disk."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def allocate_zeros(length: int, dtype: type, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds ``memory_bytes``."""
    if length * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(length, dtype)
    with open_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    Packing each index into its key's low bits makes this several times faster than NumPy's stable ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = (keys.astype(np.int64) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


class _SpilledArray(NamedTuple):
    offset: int
    shape: tuple[int, int]


class SpillQueue:
    """A disk-backed priority queue of integer tuples, pushed and popped in bulk.

    Tuples are the columns of an array whose first row holds their keys. Tuples with equal keys are popped in FIFO
    order. The queue is monotone: keys pushed while draining must not be less than the last popped key.

    ``bounds`` partitions the keys into buckets ``[bounds[i], bounds[i + 1])``. A single-key bucket can be any size and
    is popped about ``block`` tuples at a time. A multi-key bucket is popped all at once, so it must be small.
    """

    def __init__(self, bounds: np.ndarray, block: int, memory_bytes: int):
        self._bounds = bounds
        self._block = block
        self._memory_bytes = memory_bytes
        self._buckets: list[deque[np.ndarray | _SpilledArray]] = [
            deque() for _ in bounds[1:]
        ]
        self._held_bytes = 0
        self._file: BinaryIO | None = None

    def push(self, tuples: np.ndarray, front: bool = False) -> None:
        """Enqueue tuples after existing ones with the same key, or before them if ``front`` is true."""
        if (tuples[0, 1:] < tuples[0, :-1]).any():
            tuples = tuples.take(stable_argsort(tuples[0]), axis=1)
        offsets = np.searchsorted(tuples[0], self._bounds)
        nonempty = np.flatnonzero(offsets[1:] > offsets[:-1])
        enqueue = deque.appendleft if front else deque.append
        for bucket, start, end in zip(
            nonempty.tolist(),
            offsets[nonempty].tolist(),
            offsets[nonempty + 1].tolist(),
        ):
            enqueue(self._buckets[bucket], tuples[:, start:end].copy())
        self._held_bytes += tuples.nbytes
        if self._held_bytes > self._memory_bytes:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Pop all tuples in key order, yielding ``(block, bound)`` pairs.

        ``bound`` is the bucket's upper bound if the block contains the entire bucket, and its lower bound otherwise.
        """
        try:
            for bucket, low, high in zip(
                self._buckets, self._bounds.tolist(), self._bounds[1:].tolist()
            ):
                if bucket and high > low + 1:
                    tuples = self._take(bucket, np.inf)
                    yield tuples.take(stable_argsort(tuples[0]), axis=1), high
                elif bucket:
                    tuples = self._take(bucket, self._block)
                    yield tuples, low if bucket else high
                while bucket:
                    yield self._take(bucket, self._block), low
        finally:
            if self._file:
                self._file.close()

    def _take(self, bucket: deque, num_tuples: float) -> np.ndarray:
        chunks = []
        while bucket and num_tuples > 0:
            chunk = bucket.popleft()
            if isinstance(chunk, _SpilledArray):
                self._file.seek(chunk.offset)
                chunk = np.empty(chunk.shape, np.int64)
                self._file.readinto(chunk)
            else:
                self._held_bytes -= chunk.nbytes
            chunks.append(chunk)
            num_tuples -= chunk.shape[1]
        return np.concatenate(chunks, axis=1)

    def _spill(self) -> None:
        self._file = self._file or open_spill_file()
        self._file.seek(0, os.SEEK_END)
        for bucket in filter(None, self._buckets):
            chunk_groups = [
                (chunk_type, list(chunks))
                for chunk_type, chunks in groupby(bucket, type)
            ]
            bucket.clear()
            for chunk_type, chunks in chunk_groups:
                bucket.extend(
                    chunks
                    if chunk_type is _SpilledArray
                    else self._write(np.concatenate(chunks, axis=1))
                )
        self._held_bytes = 0

    def _write(self, tuples: np.ndarray) -> Iterator[_SpilledArray]:
        for start in range(0, tuples.shape[1], self._block):
            chunk = tuples[:, start : start + self._block]
            offset = self._file.tell()
            self._file.write(chunk.tobytes())
            yield _SpilledArray(offset, chunk.shape)
