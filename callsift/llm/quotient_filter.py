"""Counting quotient filters over pairs of whole numbers, lossless and compact.

A pair is permuted by an invertible Feistel network, which spreads any set of pairs
evenly.  The highest bits of the result name the shard that counts the pair, the next
ones its quotient within the shard, and the rest is its remainder.  A filter lists how
many remainders each quotient has, then the remainders and their counters in order.  No
bit is lost, so every pair can be told from its quotient and remainder, and filters of
one shard merge like sorted lists.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd factors that mix the half of a pair in each step of the network.
_FACTORS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]


class Pairs(NamedTuple):
    """Permuted pairs: `high` and `low` have equally many bits."""

    high: np.ndarray
    low: np.ndarray


class Filter(NamedTuple):
    runs: bytes
    high: bytes
    low: bytes
    counts: bytes


def squeeze(data: bytes) -> bytes:
    """The data compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(blob: bytes) -> bytes:
    return pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from zero: a byte with their width, then all their lowest bytes, all the next ones and so on, compressed."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + squeeze(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())


def unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(unsqueeze(blob[1:]), np.uint8).reshape(blob[0], -1)
    wide = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    wide[:, : blob[0]] = planes.T
    return wide.reshape(-1).view("<u8")


def _mixed(half: np.ndarray, step: int, bits: int) -> np.ndarray:
    mixed = (half + np.uint64(step + 1)) * _FACTORS[step]
    return ((mixed ^ mixed >> np.uint64(32)) * _FACTORS[step]) >> np.uint64(64 - bits)


def permute(first: np.ndarray, second: np.ndarray, bits: int) -> Pairs:
    """The pairs, each number below `2**bits`, spread over all pairs of such numbers."""
    high = first ^ _mixed(second, 0, bits)
    low = second ^ _mixed(high, 1, bits)
    return Pairs(high ^ _mixed(low, 2, bits), low)


def restore(pairs: Pairs, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that `permute` was given."""
    high = pairs.high ^ _mixed(pairs.low, 2, bits)
    second = pairs.low ^ _mixed(high, 1, bits)
    return high ^ _mixed(second, 0, bits), second


def grouped(pairs: Pairs) -> tuple[Pairs, np.ndarray, np.ndarray]:
    """(distinct pairs in order, order of all pairs, where each distinct one starts in that order)."""
    order = np.argsort(pairs.high, kind="stable")
    high, low = pairs.high[order], pairs.low[order]
    if np.any((high[1:] == high[:-1]) & (low[1:] < low[:-1])):
        order = np.lexsort((pairs.low, pairs.high))
        high, low = pairs.high[order], pairs.low[order]
    new = np.ones(len(high), dtype=bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    starts = np.nonzero(new)[0]
    return Pairs(high[starts], low[starts]), order, starts


def build(pairs: Pairs, counts: np.ndarray, bits: int) -> Filter:
    """The filter of distinct pairs in order, which all belong to one shard; `bits` of `high` tell them apart there."""
    quotient_bits = min(bits, len(counts).bit_length())
    rest = np.uint64(bits - quotient_bits)
    inner = pairs.high & np.uint64((1 << bits) - 1)
    runs = np.bincount((inner >> rest).astype(np.int64), minlength=1 << quotient_bits)
    return Filter(pack(runs), pack(inner & np.uint64((1 << int(rest)) - 1)), pack(pairs.low), pack(counts))


def read(stored: Filter, shard: int, bits: int) -> tuple[Pairs, np.ndarray]:
    """(pairs, counts) of a filter of the given shard."""
    runs = unpack(stored.runs)
    quotient_bits = len(runs).bit_length() - 1
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs.astype(np.int64))
    high = np.uint64(shard << bits) | quotients << np.uint64(bits - quotient_bits) | unpack(stored.high)
    return Pairs(high, unpack(stored.low)), unpack(stored.counts)
