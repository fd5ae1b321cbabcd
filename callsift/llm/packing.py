"""Packing documents into fixed-length training sequences, with certified bin counts.

Every document becomes its token ids and an end id; only documents longer than
a sequence are cut.  Pieces are dealt at random over packing groups of bounded
size, and each group is packed by best-fit decreasing: the longest piece first,
into the fullest sequence that still has room.

Dual feasible functions then bound from below how many sequences any packing of
that group needs.  A function `f` with `sum f(x) <= 1` for all sets of sizes that
fit one sequence turns `ceil(sum f)` into such a bound.  A group that meets its
bound is certified.  Groups with a gap give up all sequences with free room,
certified groups only their emptiest one; the pieces released meet pieces of
other groups in a new deal and are packed again, until a deal saves nothing.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.byte_bpe import text_slices
from callsift.session import small_python_batches
from callsift.sources.staging import staged
from callsift.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
GROUP_PIECES = 100_000
_CACHED_WORDS = 600_000
# Encoding takes tens of times this, which a Python worker keeps for its later tasks.
_ENCODED_SLICE_BYTES = 1 << 20
_MARK = "\x01"
# Ids travel as text: in pandas a null would turn a column of whole numbers into floating-point ones.
_PIECE_COLUMNS = "doc_id string, piece int, start long, length long, ids_crc32 long"
_PACKED_COLUMNS = f"{_PIECE_COLUMNS}, sequence_id long, offset long, released boolean"


def tokenizer_definition(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Token ids of whole texts, each distinct word encoded once.

    The tokenizer drops white space and never joins text across it, so the ids
    of a text are those of its words in order.  It lower-cases too, so words
    that differ only in ASCII case count as one.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task slot
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._named = [token.content.lower() for token in self._tokenizer.get_added_tokens_decoder().values()]
        (self._mark,) = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._plain = self._passes_whole(string.ascii_lowercase)
        self._known: dict[str, bytes] = {}

    def _passes_whole(self, word: str) -> bool:
        """Whether the model gets such a word in one part and unchanged."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(word) if normalizer else word
        return text == word and (not splitter or [part for part, _ in splitter.pre_tokenize_str(text)] == [word])

    def _plain_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of small ASCII letters, which go straight to the model; that halves the time."""
        tokenize = self._tokenizer.model.tokenize
        return [array("I", [token.id for token in tokenize(w)]).tobytes() for w in words]

    def _text_ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _letter_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters, encoded as one text, which takes less than half the time.

        The tokenizer takes such a word as a whole, and its last token tells that it ends there.
        """
        ids = self._text_ids(" ".join(words))
        stops = (np.nonzero(self._ends_word[ids])[0] + 1) * 4
        if len(stops) != len(words):  # some letters come apart when the tokenizer normalises them
            return self._marked_ids(words)
        flat, stops = ids.tobytes(), stops.tolist()
        return [flat[begin:stop] for begin, stop in zip([0, *stops], stops)]

    def _marked_ids(self, words: list[str]) -> list[bytes]:
        """Ids of any words, encoded as one text with marks between them."""
        text = "".join(f"{w} {_MARK} " for w in words)
        if text.count(_MARK) > len(words):
            return [array("I", coded.ids).tobytes() for coded in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids = self._text_ids(text)
        flat, stops = ids.tobytes(), (np.nonzero(ids == self._mark)[0] * 4).tolist()
        return [flat[begin:stop] for begin, stop in zip([0, *(stop + 4 for stop in stops)], stops)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        known = self._known
        fresh = [w for w in words if w not in known]
        if len(known) + len(fresh) > _CACHED_WORDS:
            known.clear()
            fresh = words
        # The tokenizer cuts closing marks off the letters before them, so both are looked up by themselves.
        parts, closed = set(), []
        for w in fresh:
            letters = w.rstrip(string.punctuation)
            if letters != w and letters.isalpha():
                closed.append((w, letters, w[len(letters) :]))
                parts.update(closed[-1][1:])
            else:
                parts.add(w)
        plain, lettered, others = [], [], []
        for part in parts:
            if part not in known:
                kind = others if not part.isalpha() else plain if self._plain and part.isascii() and part.islower() else lettered
                kind.append(part)
        for some, ids in ((plain, self._plain_ids), (lettered, self._letter_ids), (others, self._marked_ids)):
            for part in batched(some, 1000):
                known.update(zip(part, ids(part)))
        known.update([(w, known[letters] + known[marks]) for w, letters, marks in closed])
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the ids of all texts in one array, and where each text's ids end in it."""
        lower = pc.ascii_lower(texts)
        if any(pc.any(pc.match_substring(lower, name)).as_py() for name in self._named):
            lower = texts  # a special token is named in its own case only
        words = pc.split_pattern(pc.replace_substring(lower, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        stops = np.cumsum([0, *map(len, ids)]) // 4
        of_word = pa.LargeListArray.from_arrays(pa.array(stops), pa.array(np.frombuffer(b"".join(ids), dtype="<u4")))
        in_text = of_word.take(coded.indices)
        last_word = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
        return in_text.flatten().to_numpy(), in_text.offsets.to_numpy()[last_word]


def document_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and end id, cut only where longer than `capacity`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        end = np.array([END_ID], dtype="<u4")
        for part in text_slices(batches, _ENCODED_SLICE_BYTES):
            pa.default_memory_pool().release_unused()  # of the slice before, and of earlier tasks of this worker
            ids, ends = encoder.encode(part.column("text"))
            rows, begin = [], 0
            for row, stop in enumerate(ends.tolist()):
                own = np.concatenate([ids[begin:stop], end])
                begin = stop
                for piece, start in enumerate(range(0, len(own), capacity)):
                    cut_ids = own[start : start + capacity]
                    rows.append((row, piece, start, len(cut_ids), zlib.crc32(cut_ids)))
            row, piece, start, length, crc = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    picked = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return picked.mapInArrow(cut, _PIECE_COLUMNS)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of every length, and the free room of every bin."""
    bins, offsets, free = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = chosen, capacity - room
        free[chosen] = left = room - size
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, np.array(free, dtype=np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int, steps: int = 30) -> int:
    """A lower bound on the bins any packing needs, the best over two families of dual feasible functions."""
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for k in range(1, steps + 1):  # rounding: x stays where (k+1)x is whole, else floor((k+1)x)/k
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    for small in range(1, capacity // 2 + 1):  # sizes over C - small fill a bin alone, sizes under small count nothing
        alone = int(count[capacity - small + 1 :].sum())
        middle = int(count[small : capacity - small + 1] @ size[small : capacity - small + 1])
        best = max(best, alone - (-middle // capacity))
    return best


def _packed(pieces: DataFrame, deal: int, groups: int, capacity: int) -> DataFrame:
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        open_bins = free > 0
        if len(free) == fewest_bins(lengths, capacity):
            open_bins &= np.arange(len(free)) == int(np.argmax(free))
        return group.drop(columns="part").assign(sequence_id=(deal << 56) + (int(key[0]) << 28) + bins, offset=offsets, released=open_bins[bins])

    dealt = pieces.withColumn("part", F.floor(F.rand(deal) * groups).cast("long"))
    return staged(dealt.groupBy("part").applyInPandas(pack, _PACKED_COLUMNS), f"packed-{deal}")


def _bins(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def pack_documents(
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is a piece holding the end id alone.  Repeated rows
    are packed like different documents, and null ids are kept.  `sequence_id`
    numbers are unique but not consecutive; offsets in a sequence leave no gap.
    """
    with small_python_batches(docs.sparkSession):
        pieces = staged(document_pieces(docs, definition, id_col, text_col, capacity), "pieces")
    groups = -(-max(1, pieces.count()) // group_pieces)
    deal, settled = 0, []
    current = _packed(pieces, deal, groups, capacity)
    while groups > 1:
        pool = current.filter("released")
        before = _bins(pool)
        groups = -(-pool.count() // group_pieces)
        if not before:
            break
        deal += 1
        again = _packed(pool.select(pieces.columns), deal, groups, capacity)
        saved = before - _bins(again)
        if saved <= 0:
            break
        settled.append(current.filter("NOT released"))
        current = again
    for part in settled:
        current = current.unionByName(part)
    return current.drop("released").withColumn("doc_id", F.col("doc_id").cast("long"))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole `documents` table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_definition())
