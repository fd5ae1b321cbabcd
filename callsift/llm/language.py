"""Language identification by a bidirectional recurrent network over bytes.

The network labels every byte of every text; a document's probability of a
language is the mean over its positions.  It learns from a bounded sample: for
each language of the training fold at most `SAMPLE_PER_LANGUAGE` documents,
`SAMPLE_WINDOWS` windows of `TRAIN_WIDTH` bytes from each.  Prediction reads
whole texts, in windows of `WIDTH` bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.folds import fold, sample_per_class
from callsift.llm.gru import ByteTagger
from callsift.sources.tables import read_table

UNDETERMINED = "und"
FOLDS, HELD_OUT_FOLD = 4, 2
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_WINDOWS = 4
TRAIN_WIDTH, TRAIN_STEPS = 32, 200
WIDTH = 64
_WINDOWS_AT_ONCE = 2048
_SPACE = 32


def _windows(text: bytes, width: int) -> np.ndarray:
    """The text cut into windows, the last one filled up with spaces."""
    count = -(-len(text) // width)
    padded = np.full(count * width, _SPACE, dtype=np.uint8)
    padded[: len(text)] = np.frombuffer(text, dtype=np.uint8)
    return padded.reshape(count, width)


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[ByteTagger, list[str]]:
    """The network and the languages it knows, in order.

    Learns only from rows outside the held-out fold whose language and text are
    not null and whose text has a letter.  Without such a row it knows no language.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & F.coalesce(fold("id", FOLDS) != HELD_OUT_FOLD, F.lit(True))
    )
    chosen = sample_per_class(usable.select("id", "lang"), "lang", "id", SAMPLE_PER_LANGUAGE).distinct()
    spots = [
        F.substring(F.col("text"), (F.pmod(F.xxhash64(F.col("id"), F.lit(k)), F.greatest(F.length("text") - TRAIN_WIDTH, F.lit(1))) + 1).cast("int"), F.lit(TRAIN_WIDTH))
        for k in range(SAMPLE_WINDOWS)
    ]
    # At most SAMPLE_PER_LANGUAGE ids per language: small enough to send to every task.
    rows = usable.join(F.broadcast(chosen), ["id", "lang"]).select("lang", F.array(*spots).alias("spots")).toPandas()
    if rows.empty:
        return ByteTagger(1), []
    languages = sorted(rows["lang"].unique())
    pieces = [(_windows(s.encode()[:TRAIN_WIDTH], TRAIN_WIDTH)[0], languages.index(lang)) for lang, spots in zip(rows["lang"], rows["spots"]) for s in spots if s]
    order = sorted(range(len(pieces)), key=lambda i: (pieces[i][1], pieces[i][0].tobytes()))  # the same model whatever the order of the rows
    model = ByteTagger(len(languages))
    model.fit(np.stack([pieces[i][0] for i in order]), np.array([pieces[i][1] for i in order]), TRAIN_STEPS)
    return model, languages


def document_probabilities(model: ByteTagger, texts: list[bytes]) -> np.ndarray:
    """(texts, classes): mean label probability over all bytes of each text; texts must not be empty."""
    counts = np.array([-(-len(t) // WIDTH) for t in texts])
    totals = np.zeros((len(texts), len(model.weights["bias"])))
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    for at in range(0, len(owner), _WINDOWS_AT_ONCE):
        owners = owner[at : at + _WINDOWS_AT_ONCE]
        # Only the windows at hand are cut, so that a worker holds no second copy of all texts.
        pieces = [texts[i][max(at - first[i], 0) * WIDTH : (at + len(owners) - first[i]) * WIDTH] for i in range(owners[0], owners[-1] + 1)]
        places = np.arange(at, at + len(owners)) - first[owners]
        lengths = np.minimum(np.array([len(texts[i]) for i in owners]) - WIDTH * places, WIDTH)
        np.add.at(totals, owners, model.pooled(np.concatenate([_windows(p, WIDTH) for p in pieces]), lengths))
    return totals / np.array([[len(t)] for t in texts])


def predict_language(docs: DataFrame, model: ByteTagger, languages: list[str], text_col: str = "text", label_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """`docs` with the predicted language and its probability.

    A null text or one without a letter gets `und` and score 0, and so do all where no language is known.  Every row and
    column of the input is kept.
    """

    @F.pandas_udf("label string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        labels, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if t and languages]
        if rows:
            probabilities = document_probabilities(model, [texts.iloc[i] for i in rows])
            labels[rows] = np.array(languages, dtype=object)[probabilities.argmax(axis=1)]
            scores[rows] = np.clip(probabilities.max(axis=1), 0.0, 1.0)
        return pd.DataFrame({"label": labels, "score": scores})

    lettered = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary"))
    return docs.withColumn("_language", predict(lettered)).withColumns({label_col: F.col("_language.label"), score_col: F.col("_language.score")}).drop("_language")


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of `documents`, and whether the model could have seen its label."""
    docs = read_table(spark, tables_dir, "documents")
    model, languages = train_language_model(docs)
    return predict_language(docs.select("doc_id", "text"), model, languages).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
