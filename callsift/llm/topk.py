"""Exact top-k search by inner product with ball trees.

Candidates are split into shards of bounded size.  Each shard builds a ball
tree: every node keeps the mean of its vectors and the distance to the furthest
of them, so no vector below it can score more than `q . mean + |q| * radius`.
A query visits the leaves in order of this bound and stops when it falls below
the k-th best score found so far.

A query first searches one shard only, its home.  The k-th score found there
goes with it to all other shards, which so start with a tight cut-off.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.vectors import stacked, usable_vector
from callsift.sources.staging import staged
from callsift.sources.tables import read_table

SCALE = 1024
BEST = 10
QUERY_STEP = 100
SHARD_ROWS = 100_000
QUERY_ROWS = 50_000
LEAF_ROWS = 256
_QUERIES_AT_ONCE = 1024
_NOTHING = np.iinfo(np.int64).min
_HIT = "query_id long, vec_id long, score long"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components as `floor(1024 * x)`, in doubles."""
    return np.floor(SCALE * vectors)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors as 64-bit integers, cut to that range where they exceed it."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:  # every partial sum is a whole number that a double holds exactly
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a).dot(whole(b).T), _NOTHING + 1, np.iinfo(np.int64).max).astype(np.int64)


class BallTree:
    """A balanced tree over the rows of a matrix; level `l` has `2**l` nodes."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(vectors))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        edges = [0, len(vectors)]
        while True:
            parts = [self.order[a:b] for a, b in zip(edges, edges[1:])]
            centres = np.stack([vectors[p].mean(axis=0) for p in parts])
            radii = np.array([np.sqrt(((vectors[p] - c) ** 2).sum(axis=1).max()) for p, c in zip(parts, centres)])
            self.levels.append((centres, radii))
            if max(map(len, parts)) <= leaf_rows:
                break
            finer = [0]
            for a, b in zip(edges, edges[1:]):
                own, middle = self.order[a:b], (b - a) // 2
                widest = np.argmax(np.ptp(vectors[own], axis=0))
                self.order[a:b] = own[np.argpartition(vectors[own, widest], middle)]
                finer += [a + middle, b]
            edges = finer
        self.leaves = [self.order[a:b] for a, b in zip(edges, edges[1:])]

    def bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """(queries, leaves): the most a vector in the leaf can score; minus infinity where a node above falls below `floor`."""
        length = np.linalg.norm(queries, axis=1)[:, None]
        above = np.full((len(queries), 1), np.inf)
        for level, (centres, radii) in enumerate(self.levels):
            own = queries @ centres.T + length * radii
            own += 1.0 + 1e-9 * np.abs(own)  # more than rounding can take away
            above = np.minimum(own, np.repeat(above, 2, axis=1) if level else above)
            above[above < floor[:, None]] = -np.inf
        return above


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids), each (queries, best): the highest scores not below `floor`, ties to the smaller id; rows with another `query_ids` only."""
    tree = BallTree(vectors)
    all_scores, all_ids = [], []
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        q, own, low = (x[at : at + _QUERIES_AT_ONCE] for x in (queries, query_ids, floor.astype(np.float64)))
        scores = np.full((len(q), best), _NOTHING)
        found = np.full((len(q), best), np.iinfo(np.int64).max)
        bounds = tree.bounds(q, low)
        visits = np.argsort(-bounds, axis=1, kind="stable")
        for leaf_of in visits.T:
            kth = np.maximum(low, scores[:, -1])
            bound = bounds[np.arange(len(q)), leaf_of]
            active = np.nonzero((bound >= kth) & (bound > -np.inf))[0]
            if not len(active):
                break
            for leaf in np.unique(leaf_of[active]):
                rows, members = active[leaf_of[active] == leaf], tree.leaves[leaf]
                new = exact_products(q[rows], vectors[members])
                new[(ids[members][None, :] == own[rows][:, None]) | (new < low[rows][:, None])] = _NOTHING
                both = np.concatenate([scores[rows], new], axis=1)
                names = np.concatenate([found[rows], np.broadcast_to(ids[members], new.shape)], axis=1)
                names[both == _NOTHING] = np.iinfo(np.int64).max
                order = np.lexsort((names, -both.astype(np.float64) if np.abs(new).max() < 2**53 else ~both), axis=1)[:, :best]
                scores[rows], found[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
        all_scores.append(scores)
        all_ids.append(found)
    return np.concatenate(all_scores), np.concatenate(all_ids)


def _search_shards(candidates: DataFrame, queries: DataFrame, best: int) -> DataFrame:
    """Hits of every query in the shard it is sent to; candidates by `shard` and `block`, queries by `to_shard` and `to_block`."""

    def one(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        scores, ids = search(
            whole_numbers(stacked(shard["vector"])),
            shard["vec_id"].to_numpy(),
            whole_numbers(stacked(asked["asked"])),
            asked["query_id"].to_numpy(),
            asked["floor"].to_numpy(),
            best,
        )
        hit = scores != _NOTHING
        return pd.DataFrame({"query_id": np.repeat(asked["query_id"].to_numpy(), hit.sum(axis=1)), "vec_id": ids[hit], "score": scores[hit]})

    by_shard, by_query = candidates.groupBy("dim", "shard", "block"), queries.groupBy("width", "to_shard", "to_block")
    return by_shard.cogroup(by_query).applyInPandas(one, _HIT)


def top_inner_products(vectors: DataFrame, is_query: str, best: int = BEST, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its `best` highest inner products with other rows.

    `is_query` is a condition on the column `vec_id`.  Vectors that are null,
    empty or hold null or non-finite components, and rows without an id, take no
    part; only vectors of equal length are compared.  An id names one vector:
    where it repeats, the smallest of its vectors counts.  Scores outside 64
    bits are cut to that range.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable_vector("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = staged(rows.withColumn("dim", F.size("vector")), "search-vectors")
    total, asked = rows.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asked // query_rows))
    place = lambda salt, count: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    candidates = rows.withColumn("shard", place(1, shards)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), F.col("dim").alias("width"), place(1, shards).alias("home"), place(2, blocks).alias("to_block"))
    first = staged(_search_shards(candidates, queries.withColumnRenamed("home", "to_shard").withColumn("floor", F.lit(_NOTHING)), best), "search-home")
    if shards > 1:
        reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
        floor = F.when(F.col("n") >= best, F.col("kth")).otherwise(F.lit(_NOTHING))
        away = (
            queries.join(reached, "query_id", "left")
            .withColumn("floor", floor)
            .withColumn("to_shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .filter("to_shard != home")
            .drop("home", "n", "kth")
        )
        first = first.unionByName(_search_shards(candidates, away, best))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def run_top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all rows of `embeddings`."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), f"vec_id % {QUERY_STEP} = 0")
