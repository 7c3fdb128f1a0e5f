"""Counts in tables of fixed size, summed over all rows of a DataFrame.

Each task adds its rows into one numpy table and sends the table on in
slices; slices of the same place meet in one task, which adds them as they
stream in.  The result has a size that the caller sets, whatever the number of
rows, so it may be broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 16
WAITING = 1 << 19  # places held back until they are counted together
_SCHEMA = "slot int, counts binary"


class Tally:
    """A table of ``size`` counts that many small arrays of places are added to."""

    def __init__(self, size: int):
        self.counts = np.zeros(size, np.int64)
        self._waiting: list[np.ndarray] = []
        self._length = 0

    def add(self, places: np.ndarray) -> None:
        self._waiting.append(places)
        self._length += len(places)
        if self._length >= WAITING:
            self.settle()

    def settle(self) -> None:
        if self._waiting:
            self.counts += np.bincount(np.concatenate(self._waiting), minlength=len(self.counts))
            self._waiting, self._length = [], 0

    def slices(self) -> Iterator[tuple[int, bytes]]:
        self.settle()
        for slot, start in enumerate(range(0, len(self.counts), SLICE)):
            part = self.counts[start:start + SLICE]
            if part.any():
                yield slot, _pack(part)


def _pack(part: np.ndarray) -> bytes:
    small = part.max() < 1 << 32
    return (b"4" if small else b"8") + zlib.compress(part.astype(np.uint32 if small else np.int64).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed[1:]), np.uint32 if packed[:1] == b"4" else np.int64).astype(np.int64)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, packed in zip(batch["slot"].to_pylist(), batch["counts"]):
            part = _unpack(packed.as_py())
            if slot in sums:
                sums[slot] += part
            else:
                sums[slot] = part
    for slot, part in sums.items():
        yield pa.RecordBatch.from_pydict({"slot": pa.array([slot], pa.int32()), "counts": pa.array([_pack(part)], pa.binary())})


def collect_slices(slices: DataFrame, size: int) -> np.ndarray:
    """Add up slices made by ``Tally.slices`` and return the whole table."""
    total = np.zeros(size, np.int64)
    summed = slices.select("slot", "counts").repartition(max(1, min(64, size // SLICE)), "slot").mapInArrow(_sum_slices, _SCHEMA)
    for row in summed.collect():
        part = _unpack(bytes(row.counts))
        total[row.slot * SLICE:row.slot * SLICE + len(part)] = part
    return total


def count_places(frame: DataFrame, places: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """Count how often ``places`` names each of ``size`` places over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(size)
        for batch in batches:
            for found in places(batch):
                tally.add(found)
        for slot, counts in tally.slices():
            yield pa.RecordBatch.from_pydict({"slot": pa.array([slot], pa.int32()), "counts": pa.array([counts], pa.binary())})

    return collect_slices(frame.mapInArrow(count, _SCHEMA), size)
