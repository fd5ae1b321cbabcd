"""Runs: stretches of text in which a sequence of words repeats over and over.

A run with period `q` is a stretch in which words `q` apart are identical, with no
smaller period and no neighbouring word that continues it.  Stuck generators, pasted
tables and page furniture leave such stretches; all but their first period is
redundant.

How runs are found.  Suffixes (the text from word `i` on) are sorted, and neighbours
in that order are united in descending order of their common prefix, as Kruskal's
algorithm unites trees by weight.  Every class keeps its positions in order.  When a
union makes positions `i < j` neighbours, their common prefix is exactly the current
one, `l` words; if it spans two distances or more, the words from `i` on repeat with
period `j - i` over `j - i + l` words.  No smaller period is possible, since its
position would already lie between the two, and a pair that cannot be moved one word
to the left starts its run.  So each run is met once.

Only words within a passage of `_GRAM` words that occurs twice in the text can belong
to a run, so all others are taken out first; most texts end there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
# A run of 24 words or more and three periods or more begins with 16 words that recur one period later.
_GRAM = 16
_ROWS_AT_ONCE = 500
_RUNS = "array<struct<start: long, length: long, period: long>>"


def repeated_passages(words: np.ndarray) -> np.ndarray:
    """Which words lie in a passage of `_GRAM` words that occurs more than once; hash collisions may add some."""
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) < _GRAM + 1:
        return inside[1:] > 0
    hashes, width = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < _GRAM:
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    inside[starts] += 1
    inside[starts + _GRAM] -= 1
    return np.cumsum(inside)[:-1] > 0


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in order, and the length of the prefix that each shares with the next."""
    n, width = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - width)] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    shared = np.zeros(n - 1, dtype=np.int64)
    for rank in reversed(ranks[:-1]):
        width //= 2
        padded = np.append(rank, -1)
        shared += width * (padded[order[:-1] + shared] == padded[order[1:] + shared])
    return order, shared


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, by start, then period."""
    chosen = np.nonzero(repeated_passages(words))[0]
    if not len(chosen):
        return []
    # Stretches left out become one word that occurs nowhere else, so that nothing repeats across them.
    gaps = np.nonzero(np.diff(chosen) > 1)[0] + 1
    kept = np.insert(words[chosen], gaps, -1 - np.arange(len(gaps)))
    places = np.insert(chosen, gaps, -1).tolist()
    order, shared = sorted_suffixes(kept)
    sequence, runs = kept.tolist(), []

    def met(i: int, j: int, common: int) -> None:
        period = j - i
        if common + period >= max(LEAST_WORDS, LEAST_PERIODS * period) and (i == 0 or sequence[i - 1] != sequence[j - 1]):
            runs.append((places[i], common + period, period))

    edges = np.nonzero(shared >= _GRAM)[0]
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    owner = list(range(len(sequence)))
    classes: dict[int, list[int]] = {}

    def root(x: int) -> int:
        while owner[x] != x:
            owner[x] = x = owner[owner[x]]
        return x

    for first, second, common in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        a, b = root(first), root(second)
        large, small = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        at, before = 0, -1
        for x, following in zip(small, [*small[1:], len(sequence)]):
            at = bisect_left(large, x, at)
            if at and large[at - 1] != before:
                met(large[at - 1], x, common)
            if at < len(large) and large[at] < following:
                met(x, large[at], common)
            large.insert(at, x)
            before = x
        owner[b] = a
        classes[a] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words joined by single spaces without those after the first period of a run."""
    words = (text or b"").split()
    numbers = defaultdict(count().__next__)
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
    if runs:
        repeated = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            repeated[start + period] += 1
            repeated[start + length] -= 1
        words = [words[i] for i in np.nonzero(np.cumsum(repeated[:-1]) == 0)[0].tolist()]
    return runs, b" ".join(words)


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed), one row per input row.

    Words are separated by ASCII white space and compared exactly.  `runs` lists start
    (number of the first word, from 0), length and period in words, by start, then
    period; `collapsed` is the text without the words that a run repeats.  A null text
    counts as empty: no runs and an empty text.  Repeated rows and null ids are kept;
    further columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                runs, texts = zip(*map(collapse_runs, part.column("text").to_pylist()))
                listed = pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs], kind)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), listed, pa.array(texts, pa.binary())], names=["doc_id", "runs", "collapsed"])

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return picked.mapInArrow(collapse, f"doc_id long, runs {_RUNS}, collapsed binary").withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repetitions, and digests of all runs and of the collapsed text.

    The run with the greatest length for its period counts; ties go to the smaller
    start, then period.  A document without runs has nulls there.  `exponent_milli`
    is 1000 times length by period, rounded down.
    """
    found = collapse_repeats(docs)
    # Lengths are compared over a common denominator, so that no rounding decides.
    ahead = lambda a, b: a["length"].cast("decimal(19,0)") * b["period"] - b["length"].cast("decimal(19,0)") * a["period"]
    earlier = lambda a, b: (b["start"] < a["start"]) | ((b["start"] == a["start"]) & (b["period"] < a["period"]))
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", none, lambda a, b: F.when(a.isNull() | (ahead(b, a) > 0) | ((ahead(b, a) == 0) & earlier(a, b)), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
