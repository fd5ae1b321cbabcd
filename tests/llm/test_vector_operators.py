"""Vector search and near duplicates against brute force, with odd vectors, and the whole pipeline on odd documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callsift.llm import embedding_duplicates, topk

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
ODD = [(900, None, 0, "e"), (901, [0.0] * 8, 0, "e"), (902, [float("nan")] * 8, 0, "e"), (903, [1.0, None] * 4, 0, "e"), (904, [1.0] * 3, 0, "e"), (905, [1e30] * 8, None, "e")]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    x = np.concatenate([centres + rng.normal(scale=s, size=centres.shape) for s in (0, 0, 0.05, 0.1, 0.2)]).astype(np.float32)
    return x, np.arange(len(x)) % 3


def test_search_equals_brute_force(spark, vectors):
    x, labels = vectors
    rows = [(i, v.tolist(), int(k), "e") for i, (v, k) in enumerate(zip(x, labels))]
    got = topk.top_inner_products(spark.createDataFrame([*rows, *ODD[:5]], SCHEMA), "vec_id % 10 = 0", best=5, shard_rows=60, query_rows=7).collect()
    whole = np.floor(1024 * x.astype(np.float64)).astype(np.int64)
    for q in range(0, len(x), 10):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, score[i]) for i in order]


def test_near_duplicates_equal_brute_force(spark, vectors):
    x, labels = vectors
    rows = [(i, v.tolist(), int(k), "e") for i, (v, k) in enumerate(zip(x, labels))]
    got = {r["vec_id"]: r for r in embedding_duplicates.near_duplicate_vectors(spark.createDataFrame([*rows, *ODD], SCHEMA), block_rows=3).collect()}
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    assert linked.any() and [got[i]["n_links"] for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == embedding_duplicates._components(linked).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 906))


def test_pipeline_stages_on_odd_documents(spark, sf_small):
    docs = spark.createDataFrame(
        [(1, "one two three four", "en", "s", 18), (2, "one two three four", "en", "s", 18), (3, None, "en", None, None), (4, "123", None, "s", 3), (5, "password=abcdef99 stays here", None, "s", 28)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    own = ["score", "lang_pred", "_language", "_tokens", "secret_spans", "row", "place"]  # names that the operators use too
    docs = docs.select("*", *[F.col("doc_id").alias(name) for name in own])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *own]
    assert all(r[name] == r["doc_id"] and r["lang"] == "en" for r in docs.collect() for name in own)
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == 2 and rows[5] == "[SECRET] stays here" and set(rows) - {5} <= {1, 2}
