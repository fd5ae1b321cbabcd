"""Language-model scores from an n-gram trie in memory-mapped levels.

The first level holds every word of the training texts by its hash, with its
count; a word's place in it is its number.  The second holds every pair of
neighbouring words, keyed by the number of the first and then of the second word,
so that all successors of a context lie in one run.  Both are Elias-Fano coded
(see `levels`).

Probabilities are smoothed by absolute discounting: a successor keeps its count
less `DISCOUNT`, and what a context gives up is spread over all words by their own
frequency.  Discounted counts are stored as 16-bit steps
on a logarithmic scale.

Words are known by 63 bits of their hash.  Counts cover all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.folds import fold
from callsift.llm.levels import Level, write_level
from callsift.sources.staging import staged
from callsift.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 5, 1
DISCOUNT = 0.75
_END = 0
_WORD_BITS = 31
_TEXTS_AT_ONCE = 2000
# 16-bit codes for log10 of a discounted count, from -1 to 12.
_LOWEST, _STEPS_PER_UNIT = -1.0, 5000.0


def text_tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ends): the words of all texts, each text closed by an end token, and where each stops."""
    parts, ends = [], []
    for text in texts:
        words = (text or b"").lower().split()
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)) >> np.uint64(1))
        parts.append(np.array([_END], dtype=np.uint64))
        ends.append(len(words) + 1)
    return np.concatenate(parts).astype(np.int64), np.cumsum(ends)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(at, _TEXTS_AT_ONCE)


def _counts(keys: np.ndarray) -> pa.RecordBatch:
    distinct, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n.astype(np.int64))], names=["key", "n"])


def _known(level: Level, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number or -1, count) of every token; each distinct one is looked up once."""
    distinct, where = np.unique(tokens, return_inverse=True)
    numbers, counts = level.find(distinct)
    return numbers[where], counts[where]


class NgramModel:
    """The two levels, what each context keeps for its listed successors, and the totals."""

    def __init__(self, words: Level, pairs: Level, kept: Level, tokens: int, vocabulary: int):
        self.words, self.pairs, self.kept, self.tokens, self.vocabulary = words, pairs, kept, tokens, vocabulary

    def score(self, texts: list[bytes | None]) -> dict[str, np.ndarray]:
        """Tokens, known tokens, log10 probability by word frequency alone and by the model, for every text."""
        tokens, ends = text_tokens(texts)
        numbers, counts = _known(self.words, tokens)
        alone = (counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))
        starts = np.concatenate([[0], ends[:-1]])
        chance = alone.copy()
        first = np.zeros(len(tokens), dtype=bool)
        first[starts] = True
        follows = np.nonzero(~first)[0]
        follows = follows[numbers[follows - 1] >= 0]
        context, seen = numbers[follows - 1], counts[follows - 1]
        keys = np.where(numbers[follows] >= 0, context << _WORD_BITS | np.maximum(numbers[follows], 0), -1)
        distinct, where = np.unique(keys, return_inverse=True)
        place, code = self.pairs.find(distinct)
        listed = np.where(place >= 0, 10 ** (code / _STEPS_PER_UNIT + _LOWEST), 0.0)[where]
        contexts, back = np.unique(context, return_inverse=True)
        place, code = self.kept.find(contexts)
        held = np.where(place >= 0, 10 ** (code / _STEPS_PER_UNIT + _LOWEST), 0.0)[back]
        chance[follows] = listed / seen + np.maximum(1 - held / seen, 1e-6) * alone[follows]
        total = lambda x: np.add.reduceat(x, starts)
        return {"n_tokens": np.diff(ends, prepend=0), "n_known": total((counts > 0).astype(np.int64)), "base_score": total(np.log10(alone)), "score": total(np.log10(chance))}


def _steps(count):
    """Discounted counts as 16-bit codes."""
    return F.round((F.log10(count) - _LOWEST) * _STEPS_PER_UNIT).cast("int")


def train_ngram_model(texts: DataFrame, text_col: str = "text") -> NgramModel:
    """Counts all words and neighbouring pairs of the texts; a null text is empty."""
    binary = texts.select(F.col(text_col).cast("binary").alias("text"))

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield _counts(text_tokens(part.column("text").to_pylist())[0])

    counted = binary.mapInArrow(word_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("value"))
    counted = staged(counted, "word-counts")
    tokens, vocabulary = counted.agg(F.coalesce(F.sum("value"), F.lit(0)), F.count("*")).first()
    if vocabulary >= 1 << _WORD_BITS:
        raise ValueError(f"{vocabulary} different words do not fit {_WORD_BITS} bits")
    words = write_level(counted, "ngram-words", "<i8")

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            hashes, ends = text_tokens(part.column("text").to_pylist())
            numbers = _known(words, hashes)[0]
            inside = np.ones(len(numbers) - 1, dtype=bool)
            inside[ends[:-1] - 1] = False
            yield _counts((numbers[:-1] << _WORD_BITS | numbers[1:])[inside])

    pairs = binary.mapInArrow(pair_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    pairs = staged(pairs, "pair-counts")
    kept = pairs.groupBy(F.shiftright("key", _WORD_BITS).alias("key")).agg(_steps(F.sum(F.col("n") - DISCOUNT)).alias("value"))
    listed = pairs.select("key", _steps(F.col("n") - DISCOUNT).alias("value"))
    return NgramModel(words, write_level(listed, "ngram-pairs", "<u2"), write_level(kept, "ngram-contexts", "<u2"), tokens, vocabulary)


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score), one row per input row; a null text is empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | model.score(part.column("text").to_pylist()))

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return picked.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all `documents` under a model of four folds in five."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False))
    model = train_ngram_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
