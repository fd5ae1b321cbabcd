"""Finding secrets in texts: known shapes, and other tokens that look random.

Known shapes are assignments to a password-like name, access-key ids and long
hexadecimal strings.  Every other long token, and every long part of a token that
a known shape leaves over, goes through a battery of tests, each against what
ordinary text of that length and alphabet would show:

- uniformity: the chi-squared statistic of its characters over the alphabet of
  the inferred encoding, which ordinary text drives up by its common letters;
- runs: how often it changes between digits, capitals and small letters,
  which ordinary text rarely does between the separators of a path or name;
- serial correlation: neighbouring characters must not depend on each other.

The first two give a p-value for "this is ordinary text".  Since the number of
tokens tested grows with the corpus and short tokens carry little evidence, the
cut-off comes from the Benjamini-Hochberg procedure over the whole corpus,
separately for each class of lengths: of the different tokens reported at most
`FALSE_DISCOVERIES` are expected to be ordinary.  Copies of a token are one test,
so a common path or name does not vouch for itself.

Everything is built from Spark's own functions.  Positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.sources.staging import staged
from callsift.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 6
# A run of 24 or more of these characters is the same span whether the length is asked for at once or afterwards.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN_LEAST = 20
TOKEN = rf"[A-Za-z0-9+/_=-]{{{TOKEN_LEAST},}}"
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

FALSE_DISCOVERIES = 0.01
# Sum of squares and of cubes of the letter frequencies of European languages.
TEXT_COINCIDENCE, TEXT_TRIPLES = 0.067, 0.0056
# Share of neighbouring characters that change between digit, capital and small letter in ordinary tokens.
TEXT_CHANGES = 0.08
LARGEST_CORRELATION = 3.3
LENGTH_CLASSES = (20, 28, 40, 64, 128)
_SPAN = "array<struct<start:int,end:int,kind:int>>"
# Encodings by their characters; the first that holds the whole token is inferred.
ENCODINGS = (("0123456789abcdef", r"^[0-9a-f]+$"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", r"^[A-Z0-9]+$"), ("abcdefghijklmnopqrstuvwxyz0123456789", r"^[a-z0-9]+$"))
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="


def _spans(text: Column, pattern: str, kind: str, least_group: int = 0) -> Column:
    """Start, end and kind of the leftmost non-overlapping matches; the second group must have `least_group` characters."""
    regex = F.lit(pattern)
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.arrays_zip(F.regexp_extract_all(text, regex, 0).alias("m"), F.regexp_extract_all(text, regex, 2 if least_group else 0).alias("g")),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.coalesce(F.length(match["m"]), F.lit(0)).alias("size"),
            F.coalesce(F.length(match["g"]), F.lit(-1)).alias("group"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        span = F.struct(begin.alias("start"), (begin + piece["size"]).alias("end"), F.lit(KINDS.index(kind)).alias("kind"))
        kept = F.when((piece["group"] >= least_group) & (piece["size"] > 0), F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct((begin + piece["size"]).alias("at"), kept.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda done: done["found"])).otherwise(F.array().cast(_SPAN))


def _left_over(token: Column, spans: Column) -> Column:
    """The parts of a token outside the spans, which are in order, that are long enough to be tokens themselves."""
    start = F.struct(token["start"].alias("at"), F.array().cast(_SPAN).alias("found"))

    def part(done: Column, end: Column) -> Column:
        found = F.array(F.struct(done["at"].alias("start"), end.alias("end"), token["kind"].alias("kind")))
        return F.when(end - done["at"] >= TOKEN_LEAST, F.concat(done["found"], found)).otherwise(done["found"])

    touching = F.filter(spans, lambda s: (s["start"] < token["end"]) & (token["start"] < s["end"]))
    step = lambda done, s: F.struct(F.greatest(done["at"], s["end"]).alias("at"), part(done, s["start"]).alias("found"))
    return F.aggregate(touching, start, step, lambda done: part(done, token["end"]))


def _normal_tail(z: Column) -> Column:
    """-log10 of the upper tail of the normal distribution, zero below the mean."""
    z = F.greatest(z, F.lit(0.0))
    return (z * z / 2 + F.log(z * 2.5066 + 2.0 * F.exp(-z * 0.6))) / F.log(F.lit(10.0))


def _alphabet(token: Column) -> Column:
    alphabet = F.lit(BASE64)
    for characters, shape in reversed(ENCODINGS):
        alphabet = F.when(token.rlike(shape), F.lit(characters)).otherwise(alphabet)
    return alphabet


def _moments(token: Column, alphabet: Column) -> Column:
    """Sums over the characters' places in the alphabet: values, squares, products of neighbours; the first and last place."""
    places = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.position(c, alphabet).cast("double"))
    zero = F.struct(*[F.lit(0.0).alias(k) for k in ("last", "sum", "squares", "products")])
    return F.aggregate(
        places,
        zero,
        lambda m, x: F.struct(
            x.alias("last"), (m["sum"] + x).alias("sum"), (m["squares"] + x * x).alias("squares"), (m["products"] + m["last"] * x).alias("products")
        ),
    )


def _counts_squared(token: Column) -> Column:
    """Sum over the different characters of how often each occurs, squared."""
    size = F.length(token)
    each = F.transform(F.array_distinct(F.split(token, "")), lambda c: (size - F.length(F.replace(token, c, F.lit("")))).cast("double"))
    return F.aggregate(each, F.lit(0.0), lambda total, k: total + k * k)


def _evidence(t: Column) -> Column:
    """-log10 of the p-value of "ordinary text", zero when neighbouring characters are correlated."""
    token, m = t["token"], t["moments"]
    size, n = F.length(t["alphabet"]).cast("double"), F.length(token).cast("double")
    chi = size * t["squared"] / n - n
    expected = n * (size * TEXT_COINCIDENCE - 1) + size * (1 - TEXT_COINCIDENCE)
    spread = F.sqrt(4 * n * size * size * (TEXT_TRIPLES - TEXT_COINCIDENCE**2) + 2 * size)
    uniform = (expected - chi) / spread

    shapes = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    # Only neighbours that are both letters or digits count: a change across a separator says nothing.
    parts = F.length(F.regexp_replace(F.regexp_replace(shapes, "[aA0]+", "a"), "[^a]", ""))
    changes = F.length(F.regexp_replace(shapes, "[^aA0]", "")) - parts
    pairs = F.length(F.regexp_replace(token, "[^A-Za-z0-9]", "")) - parts
    runs = (changes - TEXT_CHANGES * pairs) / F.sqrt(TEXT_CHANGES * (1 - TEXT_CHANGES) * F.greatest(pairs, F.lit(1)))

    variance = m["squares"] - m["sum"] * m["sum"] / n
    first = F.position(F.substring(token, 1, 1), t["alphabet"]).cast("double")
    together = m["products"] - m["sum"] / n * (2 * m["sum"] - first - m["last"]) + (n - 1) * m["sum"] * m["sum"] / n / n
    serial = F.sqrt(n) * together / F.greatest(variance, F.lit(1e-9))
    return F.when(F.abs(serial) <= LARGEST_CORRELATION, _normal_tail((uniform + runs) / F.sqrt(F.lit(2.0)))).otherwise(0.0)


def _length_class(length: Column) -> Column:
    return sum((F.when(length >= bound, 1).otherwise(0) for bound in LENGTH_CLASSES[1:]), F.lit(0))


def _cut_offs(candidates: DataFrame) -> dict[int, float]:
    """For each length class the least evidence (in tenths) that the Benjamini-Hochberg procedure accepts; equal tokens are one test."""
    counted = candidates.distinct().groupBy("class", "tenths").count()  # at most a few hundred rows for each class
    above = Window.partitionBy("class").orderBy(F.desc("tenths"))
    every = Window.partitionBy("class")
    ranked = counted.select("class", "tenths", F.sum("count").over(above).alias("rank"), F.sum("count").over(every).alias("tests"))
    passing = ranked.filter(F.pow(F.lit(10.0), -F.col("tenths") / 10) * F.col("tests") <= FALSE_DISCOVERIES * F.col("rank"))
    return {r["class"]: r["least"] for r in passing.groupBy("class").agg(F.min("tenths").alias("least")).collect()}


def find_secrets(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """`docs` with `secret_spans`: start, end (exclusive) and kind (a place in `KINDS`) of every secret, in order.

    Without `keep_text` the text is left out of the result, and so of the intermediate table.

    Known shapes are always reported; random-looking tokens as far as they lie
    outside those.  A null text has no span.  All rows and columns are kept; a
    column named `secret_spans` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(_spans(text, ASSIGN, "assign", ASSIGN_LEAST), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    shaped = docs.withColumn("secret_spans", F.array_sort(known))
    tokens = F.flatten(F.transform(_spans(text, TOKEN, "random"), lambda t: _left_over(t, F.col("secret_spans"))))
    place = lambda t: [t["start"].alias("start"), t["end"].alias("end"), t["kind"].alias("kind")]
    read = F.transform(tokens, lambda t: F.struct(*place(t), F.substring(text, t["start"] + 1, t["end"] - t["start"]).alias("token")))
    coded = F.transform(read, lambda t: F.struct(*place(t), t["token"].alias("token"), _alphabet(t["token"]).alias("alphabet")))
    measured = F.transform(
        coded,
        lambda t: F.struct(
            *place(t),
            t["token"].alias("token"),
            t["alphabet"].alias("alphabet"),
            _moments(t["token"], t["alphabet"]).alias("moments"),
            _counts_squared(t["token"]).alias("squared"),
        ),
    )
    judged = F.transform(
        measured,
        lambda t: F.struct(
            *place(t),
            F.xxhash64(t["token"]).alias("hash"),
            _length_class(t["end"] - t["start"]).alias("class"),
            F.least(F.floor(10 * _evidence(t)), F.lit(300)).cast("int").alias("tenths"),
        ),
    )
    tested = shaped.withColumn("_tokens", judged)
    judged_docs = staged(tested if keep_text else tested.drop(text_col), "secret-candidates")
    least = _cut_offs(judged_docs.select(F.explode("_tokens").alias("t")).select("t.hash", "t.class", "t.tenths"))
    cut_off = F.create_map(*[F.lit(x) for pair in (least | {-1: 0}).items() for x in pair])
    random = F.transform(
        F.filter("_tokens", lambda t: F.coalesce(t["tenths"] >= cut_off[t["class"]], F.lit(False))), lambda t: F.struct(t["start"], t["end"], t["kind"])
    )
    return judged_docs.withColumn("secret_spans", F.array_sort(F.concat("secret_spans", random.cast(_SPAN)), _by_place)).drop("_tokens")


def _by_place(a: Column, b: Column) -> Column:
    """By start, then kind."""
    x, y = F.struct(a["start"], a["kind"]), F.struct(b["start"], b["kind"])
    return F.when(x < y, -1).when(x > y, 1).otherwise(0)


def mask_secrets(found: DataFrame, text_col: str = "text") -> Column:
    """The text with every span of `secret_spans` replaced by `MASK`; overlapping spans become one."""
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        apart = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], apart).otherwise(done["out"]).alias("out"))

    masked = F.aggregate("secret_spans", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size("secret_spans") > 0, masked).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document of `documents`."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("secret_spans", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))
