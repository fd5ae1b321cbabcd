"""Sorted tables of whole-number keys in Elias-Fano form, kept as memory-mapped files.

A level maps increasing keys to small values.  It is written in shards, each by
one task from one range of keys.  A shard cuts its keys into a low half, packed
at fixed width, and a high half in unary: one set bit for each key, one clear bit
wherever the high half moves on.  The clear bits are monotone pointers to the
runs of low halves that share a high half.  A lookup goes to such a run and
looks for the successor of the low half in it.  This takes about two bits a key more
than the fewest possible.

Files lie in the session's shared work folder.  Where that is a path of the
local file system on every machine, tasks map the files into memory and read
only the pages they touch; from other stores a task reads a shard when it first
needs it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.session import fresh_folder
from callsift.sources.staging import staged

SHARD_KEYS = 2_000_000
_BLOCK_WORDS = 8
# Place of the k-th set bit of every byte, 8 where there are fewer.
_SET_BIT = np.array([([i for i in range(8) if byte >> i & 1] + [8] * 8)[:8] for byte in range(256)])


def _opened(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and plain path; Hadoop writes local paths as file:/x."""
    return arrow_fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def encode_keys(keys: np.ndarray) -> tuple[int, dict[str, np.ndarray]]:
    """(width of the low half, arrays) for increasing keys, the first of which is zero."""
    n, top = len(keys), int(keys[-1])
    width = max(0, ((top + 1) // n).bit_length() - 1)
    low = np.zeros((n, max(width, 1)), dtype=np.uint8)
    for bit in range(width):
        low[:, bit] = keys >> bit & 1
    packed = np.concatenate([np.packbits(low, axis=None, bitorder="little") if width else np.zeros(0, np.uint8), np.zeros(8, np.uint8)])
    size = n + (top >> width) + 1
    words = -(-size // (64 * _BLOCK_WORDS)) * _BLOCK_WORDS
    bits = np.zeros(words * 64, dtype=np.uint8)
    bits[(keys >> width) + np.arange(n)] = 1
    high = np.packbits(bits, bitorder="little").view("<u8")
    clear = (64 - np.bitwise_count(high).astype(np.int64)).reshape(-1, _BLOCK_WORDS).sum(axis=1)
    return width, {"low": packed, "high": high, "clear": np.concatenate([[0], np.cumsum(clear)[:-1]]).astype(np.int64)}


@dataclass
class Shard:
    """Where one range of keys lies; `position` is the place of its first key in the whole level."""

    path: str
    first: int
    last: int
    count: int
    width: int
    position: int
    value_type: str
    arrays: dict | None = None

    def load(self) -> dict[str, np.ndarray]:
        if self.arrays is None:
            system, path = _opened(self.path)
            self.arrays = {}
            for name, kind in (("low", "u1"), ("high", "<u8"), ("clear", "<i8"), ("values", self.value_type)):
                if isinstance(system, arrow_fs.LocalFileSystem):
                    self.arrays[name] = np.memmap(f"{path}.{name}", dtype=kind, mode="r")
                else:
                    with system.open_input_stream(f"{path}.{name}") as f:
                        self.arrays[name] = np.frombuffer(f.read(), dtype=kind)
        return self.arrays

    def _keys_up_to(self, highs: np.ndarray) -> np.ndarray:
        """How many keys have a high half of at most `highs`; -1 stands before the first."""
        a = self.load()
        block = np.searchsorted(a["clear"], highs, side="right") - 1
        block = np.maximum(block, 0)
        words = a["high"].reshape(-1, _BLOCK_WORDS)[block]
        clear = np.cumsum(64 - np.bitwise_count(words).astype(np.int64), axis=1)
        wanted = highs - a["clear"][block]
        word = np.minimum((clear <= wanted[:, None]).sum(axis=1), _BLOCK_WORDS - 1)
        rows = np.arange(len(highs))
        wanted -= np.where(word > 0, clear[rows, np.maximum(word - 1, 0)], 0)
        octets = np.ascontiguousarray(~words[rows, word]).view(np.uint8).reshape(-1, 8)
        before = np.cumsum(np.bitwise_count(octets), axis=1, dtype=np.uint8)
        octet = np.minimum((before <= wanted[:, None]).sum(axis=1), 7)
        wanted -= np.where(octet > 0, before[rows, np.maximum(octet - 1, 0)], 0)
        bit = octet * 8 + _SET_BIT[octets[rows, octet], np.minimum(wanted, 7)]
        return np.where(highs < 0, 0, (block * _BLOCK_WORDS + word) * 64 + bit - highs)

    def _low(self, places: np.ndarray) -> np.ndarray:
        packed = self.load()["low"]
        if not self.width:
            return np.zeros(len(places), dtype=np.int64)
        anywhere = np.ndarray(len(packed) - 7, dtype="<u8", buffer=packed, strides=(1,))
        at = places * self.width
        return ((anywhere[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in this shard, -1 where it is not there; keys must lie between `first` and `last`."""
        relative = keys - self.first
        highs, lows = relative >> self.width, relative & ((1 << self.width) - 1)
        begin, end = self._keys_up_to(highs - 1), self._keys_up_to(highs)
        stop = end.copy()
        while (begin < end).any():  # the first key of the run that is not below the one sought
            middle = (begin + end) // 2
            below = (begin < end) & (self._low(np.minimum(middle, self.count - 1)) < lows)
            end = np.where((begin < end) & ~below, middle, end)
            begin = np.where(below, middle + 1, begin)
        there = (begin < stop) & (self._low(np.minimum(begin, self.count - 1)) == lows)
        return np.where(there, begin, -1)


class Level:
    """All shards of one level, in order of their keys."""

    def __init__(self, shards: list[Shard]):
        self.shards = shards
        self.firsts = np.array([s.first for s in shards], dtype=np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the level or -1, value or 0) of every key."""
        places, values = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.float64)
        owner = np.searchsorted(self.firsts, keys, side="right") - 1
        for index in np.unique(owner[owner >= 0]):
            shard = self.shards[index]
            own = np.nonzero((owner == index) & (keys <= shard.last))[0]
            if len(own):
                found = shard.find(keys[own])
                there = found >= 0
                places[own[there]] = found[there] + shard.position
                values[own[there]] = shard.load()["values"][found[there]]
        return places, values


def write_level(rows: DataFrame, label: str, value_type: str, shard_keys: int = SHARD_KEYS) -> Level:
    """Writes (key long, value) rows with distinct keys of zero or more as a level."""
    folder = fresh_folder(rows.sparkSession, label)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("key").to_numpy(), b.column("value").to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        keys, values = (np.concatenate(x) for x in zip(*parts))
        width, arrays = encode_keys(keys - keys[0])
        name = f"{folder}/{uuid.uuid4().hex}"  # a task that runs twice leaves two; only the one that counts is listed
        system, path = _opened(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        for part, array in (arrays | {"values": values.astype(value_type)}).items():
            with system.open_output_stream(f"{path}.{part}") as f:
                f.write(np.ascontiguousarray(array).tobytes())
        yield pa.RecordBatch.from_pydict({"path": [name], "first": [int(keys[0])], "last": [int(keys[-1])], "count": [len(keys)], "width": pa.array([width], pa.int64())})

    source = staged(rows.select("key", "value"), f"{label}-rows")
    pieces = -(-max(1, source.count()) // shard_keys)
    ranges = source.repartitionByRange(pieces, "key").sortWithinPartitions("key")
    listed = staged(ranges.mapInArrow(write, "path string, first long, last long, count long, width long"), f"{label}-shards")
    shards, position = [], 0
    for r in listed.orderBy("first").collect():
        shards.append(Shard(r["path"], r["first"], r["last"], r["count"], r["width"], position, value_type))
        position += r["count"]
    return Level(shards)
