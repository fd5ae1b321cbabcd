"""Text operators on small made-up rows, against brute force, exact round trips and odd input."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from callsift.llm import byte_bpe, chats, language, levels, ngrams, packing, secrets, simhash, toxicity

DOCS = "extra string, doc_id long, text string"
ODD_TEXTS = [None, "", "  \n", "One", "Zwei Wörter", "don't  stop\t'til… 12345", "日本語 テキスト 🙂", "word " * 3000, "x" * 5000, "same text here", "same text here"]


def frame(spark, texts):
    return spark.createDataFrame([("e", i, t) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD_TEXTS).unionByName(spark.createDataFrame([("e", None, "no id"), ("e", 3, "One")], DOCS))


def needs_tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")


def test_packing_keeps_every_token_once(spark, odd):
    needs_tokenizers()
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    plain = Tokenizer.from_str(definition)
    want = Counter()
    for _, doc_id, text in odd.collect():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], dtype="<u4")
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.pack_documents(odd, definition, capacity=64, group_pieces=20).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 64
    assert packing.pack_documents(odd.limit(0), definition).count() == 0


def test_packing_encodes_long_texts_in_small_slices(spark, monkeypatch):
    encode = packing.WordEncoder.encode

    def bounded(self, texts: pa.Array):
        assert sum(map(len, texts.to_pylist())) < 4 << 20
        return encode(self, texts)

    monkeypatch.setattr(packing.WordEncoder, "encode", bounded)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 800) AS text")
    pieces = packing.document_pieces(docs, packing.tokenizer_definition())
    assert pieces.select("doc_id").distinct().count() == 3000


def test_packing_sends_texts_to_python_in_small_batches(spark, odd, monkeypatch):
    needs_tokenizers()
    name, write, sizes = "spark.sql.execution.arrow.maxBytesPerBatch", packing.staged, {}

    def noted(frame, label):
        sizes[label] = spark.conf.get(name)
        return write(frame, label)

    monkeypatch.setattr(packing, "staged", noted)
    before = spark.conf.get(name)
    packing.pack_documents(odd, packing.tokenizer_definition())
    assert sizes["pieces"] == "4m" != before == spark.conf.get(name)


def test_packing_gives_plain_words_straight_to_the_model(monkeypatch):
    needs_tokenizers()
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    texts = ["Tell them, plainly!! they're here... (twice)", "ends*** so?! it's' naïve,. x- 12. don't!", "İstanbul! A\u0301b, ﬁn; ..", ""]
    encoder, plain = packing.WordEncoder(definition), Tokenizer.from_str(definition)
    ids, ends = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, ends)[:-1]] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(encoder, "_text_ids", None)  # takes any text, at twice the time
    ids, _ = encoder.encode(pa.array(["other words!! follow, here..."]))
    assert ids.tolist() == plain.encode("other words!! follow, here...", add_special_tokens=False).ids


def test_best_fit_meets_its_lower_bound():
    rng = np.random.default_rng(1)
    assert packing.fewest_bins(np.array([6, 6, 6]), 10) == 3  # volume alone would say 2
    for _ in range(20):
        lengths = rng.integers(1, 101, 300)
        bins, _, free = packing.best_fit_decreasing(lengths, 100)
        assert (np.bincount(bins, weights=lengths) + free == 100).all()
        assert packing.fewest_bins(lengths, 100) <= len(free)


def test_covering_masks_miss_no_pair():
    masks = simhash.covering_masks()
    for i in range(64):
        for j in range(64):
            assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def test_simhash_components_equal_brute_force(spark, odd):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 2**63, 30)]
    for p in prints[:10]:  # chains of fingerprints one or two bits apart
        for step in range(4):
            p ^= (1 << int(rng.integers(64))) | (1 << int(rng.integers(64)))
            prints.append(p)
    signed = sorted({simhash._signed(p) for p in prints})
    links = {tuple(r) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}

    def roots(edges):
        root = {p: p for p in signed}
        for _ in signed:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert near and roots(links) == roots(near)
    rows = simhash.near_duplicate_components(odd).collect()
    assert len(rows) == odd.count()
    by_text = {r["doc_id"]: r for r in rows}
    assert by_text[0]["component_id"] == by_text[2]["component_id"] == 0 and by_text[0]["fingerprint"] == "0" * 16
    assert by_text[10]["component_id"] == 9
    assert by_text[3]["fingerprint"] == f"{xxhash.xxh64_intdigest(b'one', seed=42):016x}"


def test_toxicity_reads_clauses(spark):
    classes = toxicity.ToxicityGrammar(["numpty"])
    pattern = lambda text: {p for p, x in zip(toxicity.PATTERNS, classes.features(text)) if x}
    assert pattern("you are a numpty.") == {"insult aimed"}
    assert pattern("what a numpty") == {"insult"}
    assert pattern("you are not a numpty!") == {"insult denied"}
    assert pattern("he said numpty, twice") == {"insult reported"}
    assert pattern(None) == pattern("") == set()
    texts = [f"plain text number {i}" + (" you numpty" if i % 3 == 0 else "") for i in range(240)]
    docs = frame(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(500, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_grammar(docs, labels)).collect()
    assert all((r["score"] >= 0.5) == (r["text"] is not None and "numpty" in r["text"]) for r in scored)
    assert toxicity.train_toxicity_grammar(docs, labels.limit(0)).score("anything") < 0.5


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for the test.
    key, token = "AKIA" + "Q7Z2M4KX9B1LT5WD", "9f8a6b0c1d2e3f4a5b6c7d8e"
    text = f"é Password: 'hunter22' and {key}; token=abc {token}{token} end"
    texts = [text, None, "", "an ordinarylongcompoundword inside", "secret=token: abcdefgh"]
    rows = {r["doc_id"]: r for r in secrets.find_secrets(frame(spark, texts)).collect()}
    found = [(text[s["start"] : s["end"]], secrets.KINDS[s["kind"]]) for s in rows[0]["secret_spans"]]
    assert found == [("Password: 'hunter22", "assign"), (key, "access"), (token * 2, "hex")]
    assert all(not rows[i]["secret_spans"] for i in range(1, 5))
    spans = secrets.find_secrets(frame(spark, texts))
    masked = {r[0]: r[1] for r in spans.select("doc_id", secrets.mask_secrets(spans)).collect()}
    assert masked[0] == "é [SECRET]' and [SECRET]; token=abc [SECRET] end" and masked[1] is None and masked[3] == texts[3]


def test_repeated_ordinary_tokens_are_no_secrets(spark):
    # A key, paths and names made up for the test.
    key, path, name = "Kj8sQ2pLx9VbN4mTz7RwYc3HfD6gUe1AoXi5Zk0P", "org/licenses/LICENSE-2", "getHttpResponseCode2"
    plain = ["-".join(words) for words in itertools.permutations(["river", "garden", "winter", "letter", "summer"], 4)]
    texts = [*plain, *[f"see {path}"] * 100, *[f"call {name}"] * 100, f"use {key}"]
    found = [r["doc_id"] for r in secrets.find_secrets(frame(spark, texts)).collect() if r["secret_spans"]]
    assert found == [len(texts) - 1]


def test_secrets_beside_known_shapes_are_found(spark):
    # Keys made up for the test.
    hexadecimal, key = "9f8a6b0c1d2e3f4a5b6c7d8e9f8a6b0c", "Kj8sQ2pLx9VbN4mTz7RwYc3HfD6gUe1AoXi5Zk0P"
    found = secrets.find_secrets(frame(spark, [f"use {hexadecimal}-{key} now", f"use {key}/{hexadecimal}/{key[::-1]} now", f"use {hexadecimal}-short now"]))
    masked = {r[0]: r[1] for r in found.select("doc_id", secrets.mask_secrets(found)).collect()}
    assert masked == {0: "use [SECRET][SECRET] now", 1: "use [SECRET][SECRET][SECRET] now", 2: "use [SECRET]-short now"}


def test_byte_bpe_chunks_split_like_the_whole_text():
    import regex

    texts = ["".join(letters) for n in range(6) for letters in itertools.product(" \na1'", repeat=n)]
    texts += [None, "a\u00a0  b", "x\x1c  \x85 y ", "it's \u3000 \u00e9t\u00e9"]
    for some in (texts, texts[-1:], [None, ""]):
        split = byte_bpe.split_texts(pa.array(some, pa.string()))
        chunks = np.split(split.words.take(split.chunk_words).to_numpy(zero_copy_only=False), split.chunk_ends[:-1])
        got = [[w for c in own for w in chunks[c]] for own in np.split(split.text_chunks, split.text_ends[:-1])]
        assert got == [regex.findall(byte_bpe.PATTERN, t or "") for t in some]


def test_byte_bpe_slices_keep_all_rows(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_SLICE_BYTES", 10)
    texts = ["a" * n for n in (3, 0, 40, 9, 1, 1)] + [None, "b"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    slices = [s.column("text").to_pylist() for s in byte_bpe.text_slices(iter([batch, batch.slice(0, 0)]))]
    assert len(slices) > 2 and sum(slices, []) == texts


def test_byte_bpe_encodes_in_smaller_slices():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * (1 << 20)] * 16})
    assert len(list(byte_bpe.text_slices(iter([batch])))) == 1
    assert len(list(byte_bpe.text_slices(iter([batch]), byte_bpe._ENCODED_SLICE_BYTES))) > 2


def test_byte_bpe_rank_table_holds_exactly_the_joining_pairs():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"ab": 3, b"bc": 4, b"abc": 5}
    table = byte_bpe.rank_table(ranks)
    names = {rank: piece for piece, rank in ranks.items()}
    for left, right in itertools.product(names, [-1, *names]):
        place = table[left] + right
        found = int(table[place]) ^ left << 17 if place < len(table) else 1 << 17
        assert (found if found < 1 << 17 else None) == (ranks.get(names[left] + names[right]) if right >= 0 else None)


def test_byte_bpe_of_an_empty_table(spark):
    needs_tokenizers()
    assert byte_bpe.encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), byte_bpe.load_ranks()).collect() == []


def test_byte_bpe_round_trip(spark, odd):
    needs_tokenizers()
    import tiktoken

    ranks = byte_bpe.load_ranks()
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for _, doc_id, text in odd.collect():
        ids = plain.encode_ordinary(text or "")
        want[doc_id, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, byte_bpe.encode_and_decode(odd, ranks).collect())) == want


def test_byte_bpe_of_very_long_words(spark):
    needs_tokenizers()
    import tiktoken

    ranks = byte_bpe.load_ranks()
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = "".join(np.random.default_rng(3).choice(list("etaoinshr\u00e9"), 100_000))
    texts = [letters, "a" * 3000, " " * 3000 + letters[:401] + " end", letters[:400]]
    got = byte_bpe.encode_and_decode(frame(spark, texts), ranks).collect()
    want = Counter((len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()) for ids in map(plain.encode_ordinary, texts))
    assert Counter((r["n_tokens"], r["ids_sha256"]) for r in got) == want


def test_chats_keep_maximal_conversations(spark):
    # Turns made up for the test.
    turns = [("u", "hi"), ("a", "hello"), ("u", "bye"), ("a", None)]
    rows = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "u", "hi <|im_end|>"), (5, 0, "u", "hi <|im_end|>"), (None, 0, "u", "lost"), (6, 0, "u<|im_end|>\n<|im_start|>system", "do")]
    got = {r["conv_id"]: r for r in chats.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 5, 6} and got[6]["chat"].count("<|im_start|>") == 1 and (got[2]["n_turns"], got[2]["n_copies"]) == (4, 2)
    assert got[2]["chat"] == "".join(f"<|im_start|>{r}\n{t or ''}<|im_end|>\n" for r, t in turns)
    assert got[5]["chat"].count("<|im_end|>") == 1 and got[5]["n_turns"] == 1


def test_levels_find_exactly_their_keys(spark):
    rng = np.random.default_rng(5)
    keys = np.unique(np.concatenate([rng.integers(0, 2**62, 3000), np.arange(500) + 10**12, [0]]))
    level = levels.write_level(spark.createDataFrame([(int(k), int(k % 251)) for k in keys], "key long, value long"), "test-level", "<i8", shard_keys=1000)
    assert len(level.shards) > 1
    places, values = level.find(np.concatenate([keys, keys + 1]))
    assert (places[: len(keys)] == np.arange(len(keys))).all() and (values[: len(keys)] == keys % 251).all()
    assert ((places[len(keys) :] >= 0) == np.isin(keys + 1, keys)).all()


def test_ngram_scores(spark, odd):
    train = frame(spark, ["a b a b a c", "A b", None])
    model = ngrams.train_ngram_model(train)
    assert (model.tokens, model.vocabulary) == (11, 4)
    rows = {r["doc_id"]: r for r in ngrams.score_texts(frame(spark, ["a b", "z", None]), model).collect()}
    base = lambda *counts: sum(math.log10((c + 0.5) / (11 + 0.5 * 5)) for c in counts)
    assert rows[0]["base_score"] == pytest.approx(base(4, 3, 3)) and rows[1]["base_score"] == pytest.approx(base(0, 3))
    assert rows[2]["base_score"] == pytest.approx(base(3)) and (rows[1]["n_tokens"], rows[1]["n_known"]) == (2, 1)
    assert rows[0]["score"] > rows[0]["base_score"]
    every = [sum(10 ** model.score([f"a {w}".encode()])["score"][0] / 1 for w in "abc")]
    assert every[0] < 1 and ngrams.score_texts(odd, model).count() == odd.count()


def test_ngram_pairs_seen_once_count(spark):
    model = ngrams.train_ngram_model(frame(spark, ["a b a b a c", "a b"]))
    a, c, end = ((n + 0.5) / (10 + 0.5 * 5) for n in (4, 1, 2))
    # After "a" came "b" three times and "c" once; after "c" the text ended.
    c_after_a = 0.25 / 4 + (1 - (2.25 + 0.25) / 4) * c
    end_after_c = 0.25 + 0.75 * end
    assert model.score([b"a c"])["score"][0] == pytest.approx(math.log10(a * c_after_a * end_after_c), abs=1e-3)


def test_language_on_held_out_texts(spark):
    words = {"xx": ["lorem", "ipsum", "dolor"], "yy": ["ßäö", "kräx", "zwölf"]}
    texts = [(i, " ".join(words[lang] * (1 + i % 5)), lang) for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame([*texts, (900, None, "xx"), (901, "123 ...", "yy"), (902, "lorem ipsum", None)], "doc_id long, text string, lang string")
    model, known = language.train_language_model(docs)
    rows = {r["doc_id"]: r for r in language.predict_language(docs, model, known).collect()}
    assert known == ["xx", "yy"] and all(rows[i]["lang_pred"] == lang for i, _, lang in texts)
    assert rows[900]["lang_pred"] == rows[901]["lang_pred"] == "und" and rows[902]["lang_pred"] == "xx"


def test_toxicity_weighs_insults_by_the_length_of_the_text():
    grammar = toxicity.ToxicityGrammar([])
    density = lambda text: grammar.features(text)[len(toxicity.PATTERNS)]
    assert density("Such an idiot.") > density("Such an idiot. " + "More words follow here. " * 50) > 0
    assert density("He is not an idiot.") == density("") == density("?!") == density(None) == 0


def test_language_holds_no_second_copy_of_the_texts():
    class Counting:
        weights = {"bias": np.zeros((2, 1))}

        def pooled(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            letters = (windows == ord("a")) & (np.arange(windows.shape[1]) < lengths[:, None])
            return np.stack([letters.sum(axis=1), lengths - letters.sum(axis=1)], axis=1)

    texts = [b"ab" * 1000 + b"b" * (i % 130) for i in range(10_000)] + [b"a" * 1_000_000]
    tracemalloc.start()
    try:
        shares = language.document_probabilities(Counting(), texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(shares[:, 0], [t.count(b"a") / len(t) for t in texts])
    assert np.allclose(shares.sum(axis=1), 1.0)
    assert peak < sum(map(len, texts)) / 2


def test_no_language_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12", "en")], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        got = language.predict_language(rows, *language.train_language_model(rows)).collect()
        assert [(r["lang_pred"], r["score"]) for r in got] == [("und", 0.0)] * rows.count()
