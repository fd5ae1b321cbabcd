"""Phrases whose words keep company far more often than chance would have it.

Texts are cut into pieces at punctuation, and phrases lie within a piece.  Words that occur
often enough are numbered.  Then phrases grow by a word at a time: one of `k` words is the
pair of the numbers of its first and its last `k - 1` words, so only phrases whose parts are
frequent are ever counted, and a pair of numbers stands for it without loss.

Pairs are counted in counting quotient filters (see `quotient_filter`).  Every batch of texts
builds one for each shard; a shard merges those of all batches, numbers the phrases that are
frequent, and tells each batch which of its entries they are.  Words are numbered alike.  The number of shards grows with
the texts.  No task holds more than a batch or a shard, and no list of phrases is broadcast.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm import quotient_filter as qf
from callsift.sources.staging import staged
from callsift.sources.tables import read_table

LEAST_COUNT = 100
MOST_WORDS = 5
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

_TEXT_AT_ONCE = 6 << 20
_TEXT_HELD = 4 * _TEXT_AT_ONCE
_WORDS_PER_SHARD = 1 << 20
_RANKING_PARTS = 64
# Lower case for A-Z; every character that ends a piece becomes a line feed.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\v\f\r", bytes(range(97, 123)) + b"\n" * 9)
_BREAK = b"."


def _batch(language: str, texts: list[bytes]) -> dict:
    """Words of some texts of one language: each different one with its count, and all in order by their place in that list."""
    places = defaultdict(count().__next__, {})
    places[_BREAK]
    words = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" " + _BREAK + b" ").split()
    tokens = np.fromiter(map(places.__getitem__, words), dtype=np.int64, count=len(words))
    counts = np.bincount(tokens, minlength=len(places))
    counts[0] = 0
    return {
        "language": language,
        "n": int(counts.sum()),
        "tokens": qf.pack(tokens),
        "words": [w.decode("utf-8", "replace") for w in places],
        "counts": counts,
    }


_BATCHES = "language string, n long, tokens binary, words array<string>, counts array<long>"


def _in_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"language": pa.string(), "n": pa.int64(), "tokens": pa.binary(), "words": pa.list_(pa.string()), "counts": pa.list_(pa.int64())})
    texts, sizes, held = defaultdict(list), Counter(), 0
    for part in rows:
        for language, text in zip(part.column("language").to_pylist(), part.column("text").to_pylist()):
            texts[language].append(text)
            sizes[language] += len(text)
            held += len(text)
            # The fuller the batches, the fewer times a phrase is counted apart, so the other languages wait.
            if sizes[language] >= _TEXT_AT_ONCE or held >= _TEXT_HELD:
                fullest = max(sizes, key=sizes.get)
                held -= sizes.pop(fullest)
                yield pa.RecordBatch.from_pylist([_batch(fullest, texts.pop(fullest))], schema)
    for item in texts.items():
        yield pa.RecordBatch.from_pylist([_batch(*item)], schema)


_REPLY = "batch long, shard long, places binary, numbers binary"


def _answered(batches: DataFrame, counted: DataFrame, renumber: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Every batch that got replies, renumbered by them."""
    replies = counted.filter("batch IS NOT NULL").select("batch", "shard", "places", "numbers")
    told = batches.groupBy("batch").cogroup(replies.groupBy("batch"))
    return staged(told.applyInArrow(renumber, "batch long, numbers binary").filter("numbers IS NOT NULL"), "phrase-numbers")


def _numbered_batch(rows: pa.Table, numbers: np.ndarray) -> pa.Table:
    """The batch of `rows` with its new numbers, null where none is left."""
    return pa.table({"batch": rows.column("batch"), "numbers": pa.array([qf.pack(numbers) if numbers.any() else None], pa.binary())})


def _numbers(totals: np.ndarray, shard: int, shard_bits: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(places of the frequent entries of a shard, number of every entry): numbers differ between shards, and the others have zero.

    The most frequent get the smallest numbers, so that lists of numbers compress well.
    """
    frequent = np.nonzero(totals >= least)[0]
    frequent = frequent[np.argsort(-totals[frequent], kind="stable")]
    number = np.zeros(len(totals), dtype=np.uint64)
    number[frequent] = (np.arange(len(frequent), dtype=np.uint64) << np.uint64(shard_bits) | np.uint64(shard)) + np.uint64(1)
    return frequent, number


def _answers(batches: list[int], shard: int, places: list[np.ndarray], found: list[np.ndarray], entries: dict[str, pa.Array]) -> pa.Table:
    """What a shard found: a row for each frequent entry, and one for each batch that has some, with their places and numbers there."""
    replies = [(b, shard, qf.pack(p[f > 0]), qf.pack(f[f > 0])) for b, p, f in zip(batches, places, found) if f.any()]
    kinds = {"batch": pa.int64(), "shard": pa.int64(), "places": pa.binary(), "numbers": pa.binary()}
    columns = zip(*replies) if replies else [[]] * len(kinds)
    size = len(entries["number"])
    answers = {name: pa.chunked_array([pa.array(column, kind), pa.nulls(size, kind)]) for (name, kind), column in zip(kinds.items(), columns)}
    return pa.table(answers | {name: pa.chunked_array([pa.nulls(len(replies), column.type), column]) for name, column in entries.items()})


def _pairs(numbers: np.ndarray, bits: int) -> tuple[np.ndarray, qf.Pairs]:
    """(where, pairs): neighbouring numbers that both stand for something; zero does not."""
    where = np.nonzero((numbers[:-1] > 0) & (numbers[1:] > 0))[0]
    return where, qf.permute(numbers[where], numbers[where + 1], bits)


def _shard_bounds(pairs: qf.Pairs, bits: int, shard_bits: int) -> np.ndarray:
    """Where each shard begins among distinct pairs in order, and their number."""
    firsts = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(bits - shard_bits)
    return np.append(np.searchsorted(pairs.high, firsts), len(pairs.high))


def _count_pairs(numbered: DataFrame, bits: int, shard_bits: int, least: int) -> DataFrame:
    """Merged filters: rows with `batch` name its frequent entries in a shard, the others the frequent pairs."""
    inner = bits - shard_bits

    def build(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for batch, blob in zip(part.column("batch").to_pylist(), part.column("numbers").to_pylist()):
                where, pairs = _pairs(qf.unpack(blob), bits)
                distinct, _, starts = qf.grouped(pairs)
                counts = np.diff(starts, append=len(where))
                bounds = _shard_bounds(distinct, bits, shard_bits)
                filled = np.nonzero(np.diff(bounds))[0]
                filters = [
                    qf.build(qf.Pairs(distinct.high[a:b], distinct.low[a:b]), counts[a:b], inner)
                    for a, b in zip(bounds[filled], bounds[filled + 1])
                ]
                columns = dict(zip(qf.Filter._fields, zip(*filters))) if filters else {name: [] for name in qf.Filter._fields}
                blobs = {name: pa.array(column, pa.binary()) for name, column in columns.items()}
                yield pa.RecordBatch.from_pydict({"shard": pa.array(filled, pa.int64()), "batch": pa.array([batch] * len(filled), pa.int64())} | blobs)

    def merge(filters: pa.Table) -> pa.Table:
        shard = filters.column("shard")[0].as_py()
        batches = filters.column("batch").to_pylist()
        stored = [qf.read(qf.Filter(*blobs), shard, inner) for blobs in zip(*(filters.column(name).to_pylist() for name in qf.Filter._fields))]
        pairs = qf.Pairs(*(np.concatenate(half) for half in zip(*(p for p, _ in stored))))
        distinct, order, starts = qf.grouped(pairs)
        totals = np.add.reduceat(np.concatenate([c for _, c in stored])[order], starts).astype(np.int64)
        frequent, number = _numbers(totals, shard, shard_bits, least)
        entries = np.empty(len(order), dtype=np.uint64)
        entries[order] = np.repeat(number, np.diff(starts, append=len(order)))
        found = np.split(entries, np.cumsum([len(c) for _, c in stored])[:-1])
        first, last = qf.restore(qf.Pairs(distinct.high[frequent], distinct.low[frequent]), bits)
        columns = {"first": first, "last": last, "number": number[frequent], "a": totals[frequent]}
        return _answers(batches, shard, [np.arange(len(f)) for f in found], found, {name: pa.array(column, pa.int64()) for name, column in columns.items()})

    filters = numbered.mapInArrow(build, "shard long, batch long, " + ", ".join(f"{name} binary" for name in qf.Filter._fields))
    return staged(filters.groupBy("shard").applyInArrow(merge, f"{_REPLY}, first long, last long, number long, a long"), "phrase-counts")


def _renumbered(numbered: DataFrame, counted: DataFrame, bits: int, shard_bits: int) -> DataFrame:
    """The batches with the numbers of phrases one word longer, each where the phrase begins."""

    def renumber(rows: pa.Table, replies: pa.Table) -> pa.Table:
        numbers = qf.unpack(rows.column("numbers")[0].as_py())
        where, pairs = _pairs(numbers, bits)
        distinct, order, starts = qf.grouped(pairs)
        bounds = _shard_bounds(distinct, bits, shard_bits)
        new = np.zeros(len(starts), dtype=np.uint64)
        for reply in replies.to_pylist():
            new[bounds[reply["shard"]] + qf.unpack(reply["places"]).astype(np.int64)] = qf.unpack(reply["numbers"])
        longer = np.zeros(len(numbers), dtype=np.uint64)
        longer[where[order]] = np.repeat(new, np.diff(starts, append=len(order)))
        return _numbered_batch(rows, longer)

    return _answered(numbered, counted, renumber)


def _numbered_words(batches: DataFrame, shard_bits: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(frequent words, batches with the numbers of theirs); words meet in the shard of their hash."""

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for batch, language, listed, counted in zip(*(part.column(name) for name in ("batch", "language", "words", "counts"))):
                # A batch has very many different words, so they stay in Arrow as far as can be.
                words, counts = listed.values, counted.values.to_numpy()
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False)), dtype=np.uint64, count=len(words))
                shards = hashes & np.uint64((1 << shard_bits) - 1)
                order = pc.sort_indices(words).to_numpy()  # words side by side with like ones compress well
                order = order[np.argsort(shards[order], kind="stable")]
                order = order[counts[order] > 0]
                filled, starts = np.unique(shards[order], return_index=True)
                places = np.split(order, starts[1:]) if len(order) else []
                dealt = pa.ListArray.from_arrays(pa.array([*starts, len(order)], pa.int32()), words.take(pa.array(order)))
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(filled, pa.int64()),
                    "batch": pa.array([batch.as_py()] * len(filled), pa.int64()),
                    "language": pa.array([language.as_py()] * len(filled), pa.string()),
                    "places": pa.array([qf.pack(p) for p in places], pa.binary()),
                    "counts": pa.array([qf.pack(counts[p]) for p in places], pa.binary()),
                    "words": pa.array([qf.squeeze(joined.as_py().encode()) for joined in pc.binary_join(dealt, "\n")], pa.binary()),
                })

    def merge(lists: pa.Table) -> pa.Table:
        shard = lists.column("shard")[0].as_py()
        places = [qf.unpack(blob) for blob in lists.column("places").to_pylist()]
        words = pa.array([w for blob in lists.column("words").to_pylist() for w in qf.unsqueeze(blob).decode().split("\n")]).dictionary_encode()
        languages = lists.column("language").combine_chunks().dictionary_encode()
        language = np.repeat(languages.indices.to_numpy(), [len(p) for p in places]).astype(np.int64)
        keys, entries = np.unique(language * len(words.dictionary) + words.indices.to_numpy(), return_inverse=True)
        counts = np.concatenate([qf.unpack(blob) for blob in lists.column("counts").to_pylist()])
        totals = np.zeros(len(keys), dtype=np.int64)
        np.add.at(totals, entries, counts.astype(np.int64))
        frequent, number = _numbers(totals, shard, shard_bits, least)
        found = np.split(number[entries], np.cumsum([len(p) for p in places])[:-1])
        which, what = np.divmod(keys[frequent], len(words.dictionary))
        return _answers(lists.column("batch").to_pylist(), shard, places, found, {
            "language": languages.dictionary.take(pa.array(which)),
            "word": words.dictionary.take(pa.array(what)),
            "number": pa.array(number[frequent], pa.int64()),
            "a": pa.array(totals[frequent], pa.int64()),
        })

    def number(rows: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = qf.unpack(rows.column("tokens")[0].as_py()).astype(np.int64)
        numbers = np.zeros(tokens.max() + 1, dtype=np.uint64)
        for reply in replies.to_pylist():
            numbers[qf.unpack(reply["places"]).astype(np.int64)] = qf.unpack(reply["numbers"])
        return _numbered_batch(rows, numbers[tokens])

    dealt = batches.mapInArrow(deal, "shard long, batch long, language string, places binary, counts binary, words binary")
    counted = staged(dealt.groupBy("shard").applyInArrow(merge, f"{_REPLY}, language string, word string, number long, a long"), "phrase-words")
    words = counted.filter("batch IS NULL").select("language", "word", "a", "number")
    return words, _answered(batches.select("batch", "tokens"), counted, number)


def frequent_phrases(docs: DataFrame, text_col: str = "text", language_col: str = "lang", least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """(language, phrase, a, n, firsts, rests, within) for all phrases of 2 to `most_words` words that occur `least` times or more.

    `firsts[i]` counts the phrase's first `i + 1` words and `rests[i]` its last `i + 1`; `n` counts all words of the
    language.  `within` tells whether some longer phrase takes in every occurrence.  A null text is empty, and a null
    language is `und`.
    """
    language = F.coalesce(F.col(language_col), F.lit(UNKNOWN_LANGUAGE)).alias("language")
    texts = docs.select(language, F.col(text_col).cast("binary").alias("text")).filter(F.length("text") > 0)
    batches = staged(texts.mapInArrow(_in_batches, _BATCHES).withColumn("batch", F.monotonically_increasing_id()), "phrase-texts")
    totals = batches.groupBy("language").agg(F.sum("n").alias("n"))
    shard_bits = ((batches.agg(F.sum("n")).first()[0] or 0) // _WORDS_PER_SHARD).bit_length()
    words, numbered = _numbered_words(batches, shard_bits, least)
    none = F.array().cast("array<long>")
    known = words.select("number", "language", F.col("word").alias("phrase"), F.col("word").alias("ending"), "a", none.alias("firsts"), none.alias("rests"))
    levels = []
    for size in range(2, most_words + 1):
        bits = max((known.agg(F.max("number")).first()[0] or 0).bit_length(), shard_bits, 1)
        counted = _count_pairs(numbered, bits, shard_bits, least)
        pairs = counted.filter("batch IS NULL").select("first", "last", F.col("number").alias("pair"), F.col("a").alias("together"))
        first, last = (known.select(F.col("number").alias(side), F.struct("*").alias(f"{side}_part")) for side in ("first", "last"))
        longer = pairs.join(first, "first").join(last, "last")
        longer = staged(longer.select(
            F.col("pair").alias("number"),
            "first_part.language",
            F.concat_ws(" ", "first_part.phrase", "last_part.ending").alias("phrase"),
            "last_part.ending",
            F.col("together").alias("a"),
            F.concat("first_part.firsts", F.array("first_part.a")).alias("firsts"),
            F.concat("last_part.rests", F.array("last_part.a")).alias("rests"),
            "first",
            "last",
        ), "phrases")
        covering = longer.select(F.explode(F.array("first", "last")).alias("number"), "a").distinct().withColumn("within", F.lit(True))
        levels.append(known.join(covering, ["number", "a"], "left"))
        if size < most_words:
            numbered = _renumbered(numbered, counted, bits, shard_bits)
        known = longer.drop("first", "last")
    levels.append(known.withColumn("within", F.lit(False)))
    phrases = levels[1]
    for level in levels[2:]:
        phrases = phrases.unionByName(level)
    phrases = phrases.join(totals, "language")
    return phrases.select("language", "phrase", "a", "n", "firsts", "rests", F.coalesce("within", F.lit(False)).alias("within"))


def collocations(phrases: DataFrame, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `most` phrases of each language that hold together best.

    Cut in two, a phrase scores `floor(1000 * a * n / (l * r))`, where its parts occur `l` and `r` times; its weakest cut
    counts, the earliest of equals.  Phrases that only occur within one longer phrase are left out.  Equal scores are
    ordered by count, then by the phrase.
    """
    wide = "decimal(19,0)"
    part_counts = F.arrays_zip("firsts", F.reverse("rests").alias("rests"))

    def cut(parts, place):
        l, r = parts["firsts"], parts["rests"]
        # Both products are exact: each stays below 38 digits.
        above = F.col("a").cast(wide) * 1000 * F.col("n").cast(wide)
        return F.struct(F.call_function("div", above, l.cast(wide) * r.cast(wide)).alias("score"), place.alias("place"), l.alias("l"), r.alias("r"))

    scored = phrases.filter(~F.col("within")).withColumn("cut", F.array_min(F.transform(part_counts, cut)))
    scored = scored.select(F.col("language").alias("lang"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTS))
    for keys in (["lang", part], ["lang"]):  # the best of each part first, so that no task ranks a whole language
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= most)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language over all `documents`."""
    return collocations(frequent_phrases(read_table(spark, tables_dir, "documents")))
