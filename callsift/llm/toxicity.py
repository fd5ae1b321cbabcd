"""Toxicity scores from a weighted finite-state pattern grammar.

A text is read as clauses of word classes: insult, threat, target, negation and
reported speech.  Three small transducers are composed.  The first cancels
insults and threats in the scope of a negation, the second marks those inside
reported speech, the third sums up each clause: what it says, and whether it is
aimed at someone.  The clause patterns that come out carry weights, so a word
counts by the clause it stands in and not by itself.

Two things are learned from a bounded sample of labelled documents, at most
`SAMPLE_PER_LABEL` of each label: the insults, as words found far more often in
toxic than in clean documents, and the weights of the clause patterns.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.folds import fold, sample_per_class
from callsift.sources.staging import staged
from callsift.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 5, 0
SAMPLE_PER_LABEL = 5000
MOST_TERMS = 3000
# Twice the log-likelihood ratio of a word's frequency in toxic and clean documents.
LEAST_EVIDENCE = 20.0
NEGATION_SCOPE = 3

# Word classes in English, German, French and Spanish; insults are learned on top of the few listed.
WORDS = {
    "insult": "idiot moron imbecile scumbag dumbass idiotin vollidiot connard connasse imbécile gilipollas imbécil",
    "threat": "kill murder strangle stab töten umbringen ermorden tuer égorger matar degollar",
    "target": "you your yourself u du dich dir euch ihr tu toi te vous tú ti vosotros usted ustedes",
    "negation": "not never no isn aren don nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "report": "said says called wrote claimed quoted sagte nannte schrieb zitierte dit écrit appelé dijo llamó escribió",
}
HOSTILE = ("insult", "threat")
PATTERNS = [f"{kind}{how}" for kind in HOSTILE for how in ("", " aimed", " denied", " reported")]
_TOKEN = re.compile(r"\w+|[.!?;:,\n]")
_WORD = re.compile(r"\w+")


def negation_transducer(symbols: list[str]) -> list[str]:
    """Hostile words up to `NEGATION_SCOPE` words after a negation come out as denied."""
    out, scope = [], 0
    for s in symbols:
        out.append(f"{s} denied" if scope and s in HOSTILE else s)
        scope = NEGATION_SCOPE if s == "negation" else max(0, scope - 1) if s != "end" else 0
    return out


def report_transducer(symbols: list[str]) -> list[str]:
    """Hostile words after a verb of saying, up to the end of the clause, come out as reported."""
    out, reporting = [], False
    for s in symbols:
        out.append(f"{s} reported" if reporting and s in HOSTILE else s)
        reporting = s == "report" or (reporting and s != "end")
    return out


def clause_transducer(symbols: list[str]) -> list[str]:
    """One pattern for each hostile word; a plain one is aimed if its clause names a target."""
    out: list[str] = []
    held: list[str] = []
    aimed = False
    for s in [*symbols, "end"]:
        if s == "end":
            out += [f"{p} aimed" if aimed and p in HOSTILE else p for p in held]
            held, aimed = [], False
        elif s == "target":
            aimed = True
        elif s.startswith(HOSTILE):
            held.append(s)
    return out


def clause_patterns(text: str | None, classes: dict[str, str], hostile: frozenset[str]) -> list[float]:
    """How often each of `PATTERNS` occurs in the whole text, and all but denied ones in 100 words, on a logarithmic scale."""
    lowered = (text or "").lower()
    words = _WORD.findall(lowered)
    if hostile.isdisjoint(words):
        return [0.0] * (len(PATTERNS) + 1)
    symbols = [classes.get(t, "other") if t[0] not in ".!?;:,\n" else "end" for t in _TOKEN.findall(lowered)]
    found = Counter(clause_transducer(report_transducer(negation_transducer(symbols))))
    meant = sum(n for p, n in found.items() if not p.endswith("denied"))
    return [*(float(np.log1p(found[p])) for p in PATTERNS), float(np.log1p(100 * meant / len(words)))]


class ToxicityGrammar:
    """Word classes, pattern weights and bias; `score` gives the probability that a text is toxic."""

    def __init__(self, learned: list[str]):
        self.classes = {w: kind for kind, words in WORDS.items() for w in words.split()}
        self.classes |= {w: "insult" for w in learned if w not in self.classes}
        self.hostile = frozenset(w for w, kind in self.classes.items() if kind in HOSTILE)
        self.weights = np.zeros(len(PATTERNS) + 2)  # the patterns, their density and a constant

    def features(self, text: str | None) -> list[float]:
        return [*clause_patterns(text, self.classes, self.hostile), 1.0]

    def score(self, text: str | None) -> float:
        return float(1.0 / (1.0 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -30, 30))))

    def fit(self, features: np.ndarray, toxic: np.ndarray, importance: np.ndarray, ridge: float = 0.1) -> None:
        """Weighted logistic regression by Newton steps; `ridge` keeps weights of unseen patterns at zero."""
        for _ in range(25):
            p = 1.0 / (1.0 + np.exp(-np.clip(features @ self.weights, -30, 30)))
            slope = features.T @ (importance * (toxic - p)) - ridge * self.weights
            curve = (features * (importance * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(self.weights))
            self.weights += np.linalg.solve(curve, slope)


def _insults(sample: DataFrame, toxic_docs: int, clean_docs: int) -> list[str]:
    """Words whose share of toxic documents is far above their share of clean ones, strongest first."""
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), 0))).alias("word"))
    counted = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    share = toxic_docs / (toxic_docs + clean_docs)
    seen = F.col("t") + F.col("c")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (seen * expected))).otherwise(0.0)
    evidence = 2 * (part(F.col("t"), share) + part(F.col("c"), 1 - share))
    ratio = (F.col("t") + 0.5) / (toxic_docs + 1) / ((F.col("c") + 0.5) / (clean_docs + 1))
    strong = counted.withColumn("evidence", evidence).filter((F.col("evidence") >= LEAST_EVIDENCE) & (ratio >= 15))
    return [r["word"] for r in strong.orderBy(F.desc("evidence"), "word").limit(MOST_TERMS).collect()]


def train_toxicity_grammar(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityGrammar:
    """Learns from labelled rows outside the held-out fold.

    Null labels and ids are passed over, repeated texts count once.  Without a
    toxic or without a clean example every text scores one half or below.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1) & (fold("id", FOLDS) != HELD_OUT_FOLD)
    )
    chosen = sample_per_class(usable, "toxic", "id", SAMPLE_PER_LABEL).distinct()
    # At most SAMPLE_PER_LABEL ids of two labels: small enough to send to every task.
    sample = staged(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "toxic").dropDuplicates(),
        "toxicity-sample",
    )
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    sampled = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sampled) < 2:
        grammar = ToxicityGrammar([])
        grammar.weights[-1] = -1.0
        return grammar
    grammar = ToxicityGrammar(_insults(sample, sampled[1], sampled[0]))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.features)

    rows = sample.select(F.coalesce("text", F.lit("")).alias("text"), "toxic").select(features("text").alias("x"), "toxic").toPandas()
    toxic = rows["toxic"].to_numpy(dtype=float)
    rate = {k: totals[k] / sum(totals.values()) / sampled[k] * len(rows) for k in sampled}
    grammar.fit(np.stack(rows["x"].to_list()), toxic, np.where(toxic == 1, rate[1], rate[0]))
    return grammar


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with each whole text's probability of being toxic; null and empty texts score like harmless ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of `documents`, learned from the labels of four folds in five."""
    docs = read_table(spark, tables_dir, "documents")
    grammar = train_toxicity_grammar(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), grammar)
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
