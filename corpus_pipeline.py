"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept.  All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.language import UNDETERMINED, predict_language, train_language_model
from callsift.llm.packing import pack_documents, tokenizer_definition
from callsift.llm.secrets import find_secrets, mask_secrets
from callsift.llm.simhash import near_duplicate_components
from callsift.llm.toxicity import score_toxicity, train_toxicity_grammar
from callsift.session import small_python_batches
from callsift.sources.staging import staged
from callsift.sources.tables import read_table


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and each document whole as `row`, so that none of its columns meets theirs."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language cannot be determined, and names the language of those that lack it.

    Texts that are null or have no letter go.  Where no document can teach a language, the others stay as they are.
    """
    model, languages = train_language_model(docs)
    if not languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predicted = predict_language(set_aside(docs), model, languages).filter(F.col("lang_pred") != UNDETERMINED)
    return predicted.select(F.col("row").withField("lang", F.coalesce("lang", "lang_pred")).alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, judged by a grammar learned from `labels`."""
    grammar = train_toxicity_grammar(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(set_aside(docs), grammar).filter("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group.

    Rows are told apart by their place in the Parquet files, so repeated and
    null ids do no harm; documents from elsewhere are written to files first.
    """
    rows = docs if docs.inputFiles() else staged(docs, "documents")
    placed = rows.select("text", F.struct("*").alias("row"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    groups = near_duplicate_components(placed, id_col="place")
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("place"))
    return placed.join(kept, "place", "left_semi").select("row.*")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every secret in a text by a mask; all documents stay, with their new length in characters."""
    found = find_secrets(set_aside(docs))
    masked = found.withColumn("text", mask_secrets(found))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secret_spans") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return masked.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences, one row per piece."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("identify language", identify_language),
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("mask secrets", mask_found_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`, each one's result written to the shared work folder before the next."""
    docs = read_table(spark, tables_dir, "documents")
    with small_python_batches(spark):
        for name, stage in STAGES[:-1]:
            docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        return STAGES[-1][1](spark, docs, tables_dir)
