"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors with cosine `c` are `sqrt(2 - 2c)` apart.  Projected on a random
normal direction and cut into steps of `STEP`, two vectors land in the same
step with a probability that falls with their distance.  A table's bucket is
the combination of several such steps; the number of projections grows with the
logarithm of the input, so that unrelated vectors rarely meet, and the number of
tables is set so that a pair exactly at the threshold is missed with at most
`MISS` probability.  Every pair that meets is checked by its exact cosine.

Equal vectors count as one with a weight, and pairs are counted inside the
tasks, each in the first table where it meets, so no list of pairs is ever
written.  A bucket larger than a block is compared block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.vectors import stacked, usable_vector
from callsift.operators.components import connected_components
from callsift.sources.staging import staged
from callsift.sources.tables import read_table

LEAST_COSINE = 0.98
MISS = 0.001
STEP = 1.5
BLOCK_ROWS = 1000
UNIT_ROWS = 50_000
_SEED = 20240229


def same_step(distance: float, step: float = STEP) -> float:
    """Probability that two vectors `distance` apart fall into the same step of one projection."""
    r = step / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(rows: int, least_cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """(projections, tables) for a number of vectors."""
    projections = max(4, math.ceil(math.log(max(rows, 2)) / -math.log(same_step(math.sqrt(2)))))
    together = same_step(math.sqrt(2 - 2 * least_cosine)) ** projections
    return projections, math.ceil(math.log(MISS) / math.log(1 - together))


def bucket_keys(units: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """(rows, tables): one 64-bit bucket key for each unit vector and table."""
    rng = np.random.default_rng([_SEED, units.shape[1]])
    directions = rng.normal(size=(units.shape[1], tables * projections))
    steps = np.floor((units @ directions + rng.uniform(0, STEP, tables * projections)) / STEP).astype(np.int64)
    mix = rng.integers(1, 2**62, tables * projections) | 1
    return (steps * mix).reshape(len(units), tables, projections).sum(axis=2)


def _components(linked: np.ndarray) -> np.ndarray:
    """Smallest member index reachable by each member of a symmetric link matrix."""
    root = np.arange(len(linked))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _count_links(group: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Weighted links of each vector and edges that connect the linked ones, over all buckets of a work unit."""
    out = []
    for (table, *_), bucket in group.groupby(["table", "label", "key", "left", "right"], sort=False):
        if len(bucket) < 2:
            continue
        units = stacked(bucket["vector"])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        linked = units @ units.T >= least_cosine
        np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        keys, part = np.stack(bucket["keys"].to_list()), bucket["part"].to_numpy()
        root = _components(linked)
        if bucket["left"].iat[0] != bucket["right"].iat[0]:
            linked &= part[:, None] != part[None, :]  # pairs inside a block are counted where it meets itself
        for earlier in range(table):
            linked &= keys[:, None, earlier] != keys[None, :, earlier]
        ids = bucket["class"].to_numpy()
        touched = (root != np.arange(len(root))) | linked.any(axis=1)
        out.append(pd.DataFrame({"class": ids, "links": linked @ bucket["weight"].to_numpy(), "other": ids[root]})[touched])
    return pd.concat(out) if out else pd.DataFrame({"class": [], "links": [], "other": []}, dtype="int64")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per input row.

    Rows are compared when their labels are equal and not null.  Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, and neither do vectors of different length.  Repeated rows link
    with each other like other equal vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    usable = F.col("label").isNotNull() & usable_vector("vector") & F.exists("vector", lambda x: x != 0)
    marked = rows.withColumn("class", F.when(usable, F.xxhash64("label", "vector")))
    classes = marked.filter(F.col("class").isNotNull()).groupBy("class").agg(
        F.first("vector").alias("vector"), F.xxhash64(F.first("label"), F.size(F.first("vector"))).alias("label"), F.count("*").alias("weight"), F.min("vec_id").alias("first_id")
    )
    classes = staged(classes, "vector-classes")
    projections, tables = table_plan(classes.count(), least_cosine)

    @F.pandas_udf("array<long>")
    def keys(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column), dtype=object)
        for _, same in column.groupby(column.map(len)):
            units = stacked(same)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            for place, row in zip(same.index, bucket_keys(units, projections, tables)):
                out.at[place] = row
        return out

    hashed = staged(classes.withColumn("keys", keys("vector")), "vector-buckets")
    members = hashed.select("class", "label", F.posexplode("keys").alias("table", "key"))
    shared = members.groupBy("table", "label", "key").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    placed = members.join(shared, ["table", "label", "key"]).withColumn("part", F.pmod(F.xxhash64("class", "table"), blocks).cast("int"))
    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "class", "table", "key", "part", F.least("part", "with").alias("left"), F.greatest("part", "with").alias("right")
    )
    units = max(1, -(-pairs.count() // UNIT_ROWS))
    work = pairs.join(hashed.drop("first_id"), "class").withColumn("unit", F.pmod(F.xxhash64("table", "label", "key", "left", "right"), F.lit(units)))
    counted = staged(
        work.groupBy("unit").applyInPandas(lambda group: _count_links(group, least_cosine), "class long, links long, other long"), "vector-links"
    )
    links = counted.groupBy("class").agg(F.sum("links").alias("links"))
    roots = connected_components(counted, "class", "other").select(F.col("node").alias("class"), F.col("component").alias("root"))
    rooted = classes.select("class", "weight", "first_id").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = rooted.join(smallest, "root").join(links, "class", "left").select("class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    joined = marked.select("vec_id", "class").join(labelled, "class", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole `embeddings` table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
