"""Runs of repeated words against a search by trying every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from callsift.llm.repeats import collapse_repeats, find_runs, run_digests


def runs_by_trial(words: list[int]) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = (d for d in range(1, period) if period % d == 0)
            if length >= max(24, 3 * period) and not any(words[at : at + length - d] == words[at + d : at + length] for d in smaller):
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_trial_of_every_period():
    random.seed(3)
    found = 0
    for _ in range(800):
        words = []
        for _ in range(random.randint(1, 6)):
            unit = [random.randint(0, random.choice([1, 2, 5, 30])) for _ in range(random.randint(1, 15))]
            words += unit * random.choice([1, 1, 2, 3, 5, 9])
        expected = runs_by_trial(words)
        found += len(expected)
        assert find_runs(np.array(words, dtype=np.int64)) == expected
    assert found > 500


def test_a_million_words():
    assert find_runs(np.zeros(1_000_000, dtype=np.int64)) == [(0, 1_000_000, 1)]
    assert find_runs(np.arange(1_000_000) % 70_000) == [(0, 1_000_000, 70_000)]


def test_odd_rows(spark):
    line = "the cat sat "
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, f"so  {line * 9}\tdown", "x"), (4, f"so  {line * 9}\tdown", "x"), (None, "é " * 30, "x"), (5, line * 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_repeats(docs).collect()), key=str)
    assert got == [
        (1, [], ""), (2, [], ""), (3, [], ""),
        (4, [(1, 27, 3)], "so the cat sat down"), (4, [(1, 27, 3)], "so the cat sat down"),
        (5, [], (line * 7).strip()), (None, [(0, 30, 1)], "é"),
    ]
    assert collapse_repeats(docs.limit(0)).count() == 0


def test_digests_name_the_run_with_most_repetitions(spark):
    text = " ".join(["a", "b"] * 14 + ["z"] * 24 + ["y"] * 24)
    row = run_digests(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert row[:6] == (7, 3, 28, 24, 1, 24000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,28,2\n28,24,1\n52,24,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b z y").hexdigest()
