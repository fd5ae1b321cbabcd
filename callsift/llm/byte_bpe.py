"""Byte-level BPE encoding and decoding of a corpus, each distinct word merged once.

Texts are split by the vocabulary's own pattern and the distinct words of the
whole corpus collected as arrays of bytes.  Spark's higher-order functions then
fold the merges over each word: every step joins the neighbouring pair of lowest
rank and looks up the two pairs this makes.  The ranks are one literal array in
the plan (see `rank_table`), so that a lookup takes two reads.  The few words too
long to be copied at every merge go through a heap instead.

The ids of the words go into memory-mapped levels (see `levels`), up to three ids
to a value, from which the tasks that encode whole texts read them.  Whole texts
are put together from words by Arrow, for ids as for the byte strings they decode to.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.levels import Level, write_level
from callsift.sources.staging import staged
from callsift.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pattern that belongs to the rank files: contractions, letters, digits, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ID_BITS = 17
_EMPTY = 1 << 2 * _ID_BITS
_IDS_PER_VALUE = 3
_MORE = 1 << _IDS_PER_VALUE * _ID_BITS
_NEXT_PART = 0x1E3779B97F4A7C15
_KEY_MASK = (1 << 63) - 1
_SLICE_BYTES = 32 << 20
# Encoding holds the ids and bytes of a whole slice several times over, and needs no large slices to save shuffled words.
_ENCODED_SLICE_BYTES = 6 << 20
# Folding copies the word at every merge, so longer words are merged with a heap.
_FOLDED_BYTES = 400
_PLACE_BITS = 40
# Spaces between other white space, by a class that holds all white space the pattern knows.
_WHITE = r"[\x09-\x0d\x1c-\x1f\x{85}\pZ]"
_SPACE_INSIDE = rf"{_WHITE} (?:{_WHITE}|\z)"
_CUTTING_SPACE = r"(?<!\s) | (?=\S)"


def load_ranks(folder: str | None = None, file: str = RANK_FILE) -> dict[bytes, int]:
    """Rank of every byte string; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


def rank_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Ranks of all pairs of ids that join to a known byte string, as one array.

    The entry at `a` says where the row of the left id `a` begins.  The rank of
    (a, b) lies `b` places further on, with `a` in its upper bits: rows overlap in
    each other's gaps, and an entry counts only for the row that it names.
    """
    rows: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                rows[left].append((right, rank))
    ids = max(ranks.values()) + 1
    room = np.full(2 * ids + 64, _EMPTY, dtype=np.int64)
    table = room.copy()
    table[:ids] = begin = ids + 1  # the entry between is never used: it answers for the place before a row
    for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
        columns, values = np.array(sorted(row)).T
        while True:  # rows before this one were longer, so no search starts anew from the front
            if begin + len(room) > len(table):
                table = np.concatenate([table, room])
            fits = (table[np.arange(begin, begin + 64)[:, None] + columns] == _EMPTY).all(axis=1)
            if fits.any():
                break
            begin += 64
        begin += int(fits.argmax())
        table[left] = begin
        table[begin + columns] = left << _ID_BITS | values
    return table[: np.nonzero(table != _EMPTY)[0][-1] + 1]


def merged_ids(word: Column, table: np.ndarray) -> Column:
    """Ids of one word, by folding merges in order of rank; `word` holds the ids of its single bytes."""
    end = F.array(F.lit(-1).cast("long"))  # stands on both sides of the word and joins with nothing

    def folded(ranks: Column) -> Column:
        def rank(left: Column, right: Column) -> Column:
            """Below `1 << _ID_BITS` only if the pair joins."""
            return F.get(ranks, (F.get(ranks, left.cast("int")) + right).cast("int")).bitwiseXOR(F.shiftleft(left, _ID_BITS))

        def merge(state: Column, _: Column) -> Column:
            parts, known = state["parts"], state["ranks"]
            lowest = F.array_min(known)

            def joined(at: Column) -> Column:
                both = F.get(known, at - 1)
                around = F.array(rank(F.get(parts, at - 2), both), rank(both, F.get(parts, at + 1)))
                return F.struct(
                    F.concat(F.slice(parts, F.lit(1), at - 1), F.array(both), F.slice(parts, at + 2, F.size(parts))).alias("parts"),
                    F.concat(F.slice(known, F.lit(1), at - 2), around, F.slice(known, at + 2, F.size(parts))).alias("ranks"),
                )

            place = F.array(F.array_position(known, lowest).cast("int"))
            return F.when(lowest < (1 << _ID_BITS), F.get(F.transform(place, joined), F.lit(0))).otherwise(state)

        parts = F.concat(end, word, end)
        pairs = F.zip_with(F.concat(end, word), F.concat(word, end), rank)
        state = F.struct(parts.alias("parts"), pairs.alias("ranks"))
        return F.aggregate(word, state, merge, lambda s: F.slice(s["parts"], F.lit(2), F.size(s["parts"]) - 2))

    literal = F.from_json(F.lit(json.dumps(table.tolist(), separators=(",", ":"))), "array<long>")
    return F.get(F.transform(F.array(literal), folded), F.lit(0))


def merge_long_word(ids: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Ids of one word by the same merges as `merged_ids`, in time that hardly grows faster than the word.

    Pairs wait in a heap by rank and place; one that has changed since is passed over.
    """
    end = len(ids)
    parts = [*ids.tolist(), -1]  # the last entry stands on both sides of the word
    following, before = [*range(1, end + 1), end], [end, *range(end - 1), end]

    def rank(at: int) -> int:
        left, right = parts[at], parts[following[at]]
        if left < 0 or right < 0:
            return _EMPTY
        place = table[left] + right
        found = int(table[place]) ^ left << _ID_BITS if place < len(table) else _EMPTY
        return found if found < 1 << _ID_BITS else _EMPTY

    known = [rank(at) for at in range(end)]
    waiting = [found << _PLACE_BITS | at for at, found in enumerate(known) if found != _EMPTY]
    heapify(waiting)
    while waiting:
        found, at = divmod(heappop(waiting), 1 << _PLACE_BITS)
        if known[at] != found:
            continue
        gone = following[at]
        parts[at], parts[gone], known[gone] = found, -1, _EMPTY
        following[at] = following[gone]
        if following[at] < end:
            before[following[at]] = at
        for changed in (before[at], at):
            if changed < end:
                known[changed] = rank(changed)
                if known[changed] != _EMPTY:
                    heappush(waiting, known[changed] << _PLACE_BITS | changed)
    return np.array([p for p in parts if p >= 0], dtype=np.int64)


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int | None = None) -> Iterator[pa.RecordBatch]:
    """The rows, in order, in slices of about `slice_bytes` (default `_SLICE_BYTES`) of the column `text`; a longer text is a slice of its own."""
    slice_bytes = slice_bytes or _SLICE_BYTES
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        owner = (np.cumsum(sizes) - sizes) // slice_bytes
        cuts = [0, *(np.nonzero(np.diff(owner))[0] + 1).tolist(), batch.num_rows]
        yield from (batch.slice(begin, end - begin) for begin, end in zip(cuts, cuts[1:]) if begin < end)


@dataclass
class SplitTexts:
    """Texts as sequences of chunks, and the different chunks as sequences of different words.

    A word takes in one space before it and none later.  So texts can be cut before
    every space that begins a run of white space or ends it before another
    character, and each different chunk is split by the pattern once.
    """

    words: pa.Array
    chunk_words: pa.Array
    chunk_ends: np.ndarray
    text_chunks: np.ndarray
    text_ends: np.ndarray


def split_texts(texts: pa.Array) -> SplitTexts:
    """Splits texts into words; a null text has none."""
    import regex

    find = regex.compile(PATTERN).findall
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    cut = pc.split_pattern(texts, " ")
    inside = pc.match_substring_regex(texts, _SPACE_INSIDE)
    if pc.any(inside).as_py():  # some spaces lie within a longer word of white space
        split = regex.compile(_CUTTING_SPACE).split
        cut = pa.array([split(t) if i else c for t, i, c in zip(texts.to_pylist(), inside.to_pylist(), cut.to_pylist())], cut.type)
    sizes = cut.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    coded = cut.flatten().dictionary_encode()
    chunks, places = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    # The first chunk of a text has no space before it and stands for itself; all others are " " and the chunk.
    begins = ends - sizes
    firsts = [chunks[i] for i in places[begins].tolist()]
    places[begins] = len(chunks) + np.arange(len(firsts))
    # White space at the end of a chunk would run on into the next one.
    alone = [i for i, c in enumerate(chunks) if not c or c[-1].isspace()]
    apart = [find(" " + chunks[i]) for i in alone] + [find(c) for c in firsts]
    for i in alone:
        chunks[i] = ""
    joined = np.ones(len(chunks), dtype=bool)
    joined[alone] = False
    words = find(" " + " ".join(filter(None, chunks))) if joined.any() else []
    starts = np.fromiter((w[0] == " " for w in words), dtype=bool, count=len(words))
    counts = np.zeros(len(chunks) + len(firsts), dtype=np.int64)
    counts[: len(chunks)][joined] = np.diff(np.append(np.nonzero(starts)[0], len(words)))
    order = np.concatenate([np.nonzero(joined)[0], alone, len(chunks) + np.arange(len(firsts))]).astype(np.int64)
    counts[order[int(joined.sum()) :]] = list(map(len, apart))
    for more in apart:
        words += more
    # Chunks take the order in which their words now lie.
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    known = pa.array(words, pa.large_string()).dictionary_encode()
    return SplitTexts(known.dictionary, known.indices, np.cumsum(counts[order]), rank[places], ends)


def joined_bytes(parts: pa.Array, order: pa.Array | np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings that join `parts` in the given order, each up to its place in `ends`."""
    taken = parts.take(pa.array(order))
    if not len(taken):
        return pa.array([b""] * len(ends), pa.large_binary())
    _, offsets, data = taken.buffers()
    places = np.frombuffer(offsets, dtype=np.int64)[taken.offset :][np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(places), data])


def _word_keys(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(42)), dtype=np.uint64, count=len(words))


def _part_keys(hashes: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    steps = np.asarray(parts, dtype=np.uint64) * np.uint64(_NEXT_PART)
    return ((hashes + steps) & np.uint64(_KEY_MASK)).astype(np.int64)


def _level_rows(hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """(key, value) rows for words given by hash, number of ids, and the ids of all in one array."""
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begins = np.nonzero(place % _IDS_PER_VALUE == 0)[0]
    values = np.add.reduceat((ids + 1) << place % _IDS_PER_VALUE * _ID_BITS, begins) if len(begins) else np.zeros(0, np.int64)
    values += np.where(place[begins] + _IDS_PER_VALUE < sizes[word[begins]], _MORE, 0)
    return pa.RecordBatch.from_pydict({"key": _part_keys(hashes[word[begins]], place[begins] // _IDS_PER_VALUE), "value": values})


def word_level(texts: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> Level:
    """Ids of all distinct words of the texts."""
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
    table = rank_table(ranks)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_texts(part.column("text")).words
            coded = words.cast(pa.large_binary())
            sizes = pc.binary_length(coded).to_numpy().astype(np.int64)
            units = byte_ids[np.frombuffer(b"".join(coded.to_pylist()), dtype=np.uint8)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_pydict(
                {"word": _word_keys(words.to_pylist()).view(np.int64), "bytes": pa.ListArray.from_arrays(offsets, pa.array(units))}
            )

    def level_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ids = batch.column("word").to_numpy().view(np.uint64), batch.column("ids")
            sizes = ids.value_lengths().to_numpy().astype(np.int64)
            long = sizes > _FOLDED_BYTES
            short = ids.filter(pa.array(~long))
            yield _level_rows(hashes[~long], sizes[~long], short.flatten().to_numpy())
            for at in np.nonzero(long)[0]:
                merged = merge_long_word(ids[int(at)].values.to_numpy(), table)
                yield _level_rows(hashes[at : at + 1], np.array([len(merged)]), merged)

    words = staged(texts.select(F.col(text_col).alias("text")).mapInArrow(distinct, "word long, bytes array<long>").distinct(), "bpe-words")
    folded = F.when(F.size("bytes") <= _FOLDED_BYTES, merged_ids(F.col("bytes"), table)).otherwise(F.col("bytes"))
    encoded = words.select("word", folded.alias("ids"))
    return write_level(encoded.mapInArrow(level_rows, "key long, value long"), "bpe-level", "<i8")


def encode_words(words: list[str], level: Level) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ends): the ids of all words, which the level must hold, in one array, and where each word's ids end in it."""
    hashes, open_words, part = _word_keys(words), np.arange(len(words)), 0
    order, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(open_words):
        coded = level.find(_part_keys(hashes[open_words], part))[1].astype(np.int64)
        for k in range(_IDS_PER_VALUE):
            own = (coded >> k * _ID_BITS & (1 << _ID_BITS) - 1) - 1
            there = own >= 0
            order.append(open_words[there])
            found.append(own[there])
        open_words, part = open_words[coded >= _MORE], part + 1
    owner = np.concatenate(order)
    ids = np.concatenate(found)[np.argsort(owner, kind="stable")]
    return ids, np.cumsum(np.bincount(owner, minlength=len(words)))


def sha256_digests(values: pa.Array) -> list[str]:
    return [hashlib.sha256(v.as_buffer()).hexdigest() for v in values]


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), one row per input row; a null text is empty.

    The digests are of the ids as little-endian unsigned 32-bit integers and of
    the bytes that the ids decode to.
    """
    level = word_level(docs, ranks, text_col)
    pieces: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_bytes = pa.array(pieces, pa.large_binary())
        id_bytes = pa.array([rank.to_bytes(4, "little") for rank in range(len(pieces))], pa.large_binary())
        for part in text_slices(batches, _ENCODED_SLICE_BYTES):
            split = split_texts(part.column("text"))
            ids, ends = encode_words(split.words.to_pylist(), level)

            def whole(source: pa.Array) -> pa.Array:
                chunks = joined_bytes(joined_bytes(source, ids, ends), split.chunk_words, split.chunk_ends)
                return joined_bytes(chunks, split.text_chunks, split.text_ends)

            encoded = whole(id_bytes)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pc.divide(pc.binary_length(encoded), 4),
                    "ids_sha256": sha256_digests(encoded),
                    "decoded_sha256": sha256_digests(whole(piece_bytes)),
                }
            )

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all `documents`, encoded and decoded again."""
    return encode_and_decode(read_table(spark, tables_dir, "documents"), load_ranks())
