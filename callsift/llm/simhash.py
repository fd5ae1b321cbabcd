"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint takes the majority, bit by bit, of the hashes
of its word shingles.  Two fingerprints are linked when they differ in at most
`RADIUS` (two) bits; documents connected by links form a component.

Finding the links.  Bit `i` carries the non-zero 3-bit code `i mod 7 + 1`, and
each of the seven non-zero vectors `v` of three bits gives one hash table whose
key keeps the bits whose code has an odd number of ones in common with `v`.
For any two bits some `v` leaves both of them out of the key (two linear
conditions in three dimensions), so every pair within the radius collides in
at least one table: no pair is missed.

Within a bucket the fingerprints are not compared pair by pair.  Two of them
are within two bits exactly when they share a point at most one bit away from
each, so every member lists itself and its one-bit neighbours over the bits
outside the key, and members that list the same point are linked.  A point is
shared by at most one fingerprint per free bit and itself, so no group grows
with the data, however many near copies a document has.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.components import connected_components
from callsift.sources.staging import staged
from callsift.sources.tables import read_table

RADIUS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
_BLOCK = 65536
_BITS = 64


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks() -> list[int]:
    """The bits each of the seven tables keeps in its key."""
    return [sum(1 << i for i in range(_BITS) if ((i % 7 + 1) & v).bit_count() % 2) for v in range(1, 8)]


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text; zero when it has no word.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text
    with fewer words than a shingle has one shingle, its whole word sequence.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(_BITS, dtype=np.int64)
    for start in range(0, total, _BLOCK):
        stop = min(start + _BLOCK, total)
        shingles = map(b" ".join, zip(*(words[start + k : stop + k] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64, count=stop - start)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): one row per input row, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(text_fingerprint(t, shingle_words)) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col).cast("binary")).alias("fp"))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """(a, b): links whose components equal those of all pairs of fingerprints at most two bits apart."""
    tables = F.array(*[F.struct(F.lit(k).alias("table"), F.lit(_signed(m)).alias("mask")) for k, m in enumerate(covering_masks())])
    keyed = distinct.select("fp", F.explode(tables).alias("t")).select(
        "fp", "t.table", "t.mask", F.col("fp").bitwiseAND(F.col("t.mask")).alias("key")
    )
    shared = keyed.groupBy("table", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).filter("lo != hi").select("table", "key")
    steps = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(_BITS)])
    points = (
        keyed.join(shared, ["table", "key"], "left_semi")
        .select("fp", "table", "mask", F.explode(steps).alias("step"))
        .filter(F.col("step").bitwiseAND(F.col("mask")) == 0)
        .select("table", "fp", F.col("fp").bitwiseXOR(F.col("step")).alias("point"))
    )
    return (
        points.groupBy("table", "point")
        .agg(F.collect_set("fp").alias("members"))
        .filter(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .filter("a != b")
        .distinct()
    )


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per input row.

    `fingerprint` is 16 lowercase hex digits; `component_id` is the smallest
    id among the documents reachable over links, the document itself included.
    Null and blank texts have fingerprint zero and link like any other.  Equal
    texts share a fingerprint, so copies are one node of the graph however many
    they are.  Rows with a null id are labelled but never name a component,
    unless a component has no other rows (then null).  Ids may have any type that
    has an order.  Further columns are ignored.
    """
    marked = staged(fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(classes.select("fp"))
    roots = connected_components(links).select(F.col("node").alias("fp"), F.col("component").alias("root"))
    rooted = classes.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(labels, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def run_document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components over the whole `documents` table."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))
