"""Collocations against plain counting, and the quotient filters they are counted in."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callsift.llm import collocations as phrases_module
from callsift.llm import quotient_filter as qf
from callsift.llm.collocations import collocations, frequent_phrases


def plain_collocations(rows, least, most_words, most):
    phrases, totals = Counter(), Counter()
    for language, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language or "und"] += len(words)
            for size in range(1, most_words + 1):
                phrases.update((language or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in phrases.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) - 1 and phrases[(p[0], *p[i:j])] == a}
    found = []
    for p, a in frequent.items():
        if p not in covered:
            cuts = [(phrases[p[: k + 1]], phrases[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((1000 * a * totals[p[0]] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r))
    found.sort()
    ranks = Counter()
    result = []
    for language, score, a, phrase, l, r in found:
        ranks[language] += 1
        if ranks[language] <= most:
            result.append((language, ranks[language], phrase.decode(), -a, l, r, totals[language], -score))
    return result


@pytest.mark.parametrize("bits, shard_bits", [(1, 0), (9, 3), (20, 0), (40, 5), (63, 2)])
def test_filters_keep_every_pair(bits, shard_bits):
    numbers = np.random.default_rng(bits).integers(0, min(1 << bits, 1 << 62), (2, 5000), dtype=np.uint64) >> np.uint64(bits // 3)
    first, second = np.concatenate([numbers, numbers[:, :700]], axis=1)
    distinct, order, starts = qf.grouped(qf.permute(first, second, bits))
    counts = np.diff(starts, append=len(order))
    got = Counter()
    shards = distinct.high >> np.uint64(bits - shard_bits)
    for shard in np.unique(shards):
        part = shards == shard
        stored = qf.build(qf.Pairs(distinct.high[part], distinct.low[part]), counts[part], bits - shard_bits)
        pairs, n = qf.read(stored, int(shard), bits - shard_bits)
        got.update(dict(zip(zip(*(half.tolist() for half in qf.restore(pairs, bits))), n.tolist())))
    assert got == Counter(zip(first.tolist(), second.tolist()))


def test_equals_plain_counting(spark):
    rng = random.Random(4)
    words = ["a", "b", "The", "naïve", "日本", "x y", "c", "ab", "\x01", "d"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words[: 3 + i % 8]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", " ! "]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "en", "fr", "und", None]), text + rng.choice(["", "New York City hall", "of of of of of of of"])))
    rows += [(None, None), ("en", ""), ("de", " . "), ("en", "same words here")] + [("es", "uno dos tres cuatro cinco seis")] * 12
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, batch int, number string").repartition(5)
    got = [tuple(r) for r in collocations(frequent_phrases(docs, least=12), most=40).orderBy("lang", "rank").collect()]
    assert got == plain_collocations(rows, 12, 5, 40)
    assert {r[0] for r in got} == {"en", "fr", "und", "es"}


def test_batches_fill_up_by_language(monkeypatch):
    monkeypatch.setattr(phrases_module, "_TEXT_AT_ONCE", 1000)
    monkeypatch.setattr(phrases_module, "_TEXT_HELD", 4000, raising=False)

    def batches(languages):
        rows = pa.RecordBatch.from_pydict({"language": languages, "text": pa.array([b"word " * 20] * len(languages))})
        return Counter((row["language"], row["n"]) for batch in phrases_module._in_batches(iter([rows])) for row in batch.to_pylist())

    assert batches(["en", "fr", "de"] * 10) == {("en", 200): 1, ("fr", 200): 1, ("de", 200): 1}
    many = batches([str(i % 50) for i in range(200)])  # what all languages hold together is bounded too
    assert sum(n * k for (_, n), k in many.items()) == 4000 and many.total() > 50


def test_scores_may_pass_64_bits(spark):
    row = ("en", "a b", 2**40, 2**44, [2**41], [2**42], False)
    phrases = spark.createDataFrame([row], "language string, phrase string, a long, n long, firsts array<long>, rests array<long>, within boolean")
    assert collocations(phrases).first()["score"] == 1000 * 2**84 // 2**83


def test_empty_table(spark):
    assert collocations(frequent_phrases(spark.createDataFrame([], "lang string, text string"))).count() == 0
