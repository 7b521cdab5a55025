"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame that is
written as Parquet and read again for the next one, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import exact_duplicates
from salesmart.llm.language_id import UNKNOWN, fit_languages, predict_languages
from salesmart.llm.ngram_join import near_duplicate_groups
from salesmart.llm.packing import default_tokenizer, packed_pieces
from salesmart.llm.secret_scan import new_ledger, redact_secrets, update_ledger
from salesmart.llm.texts import keep_rows
from salesmart.operators.keys import stage


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without any letters go.

    Where no document is labelled, there is no language to judge by, and every text with a letter stays.
    """
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # A column named like a prediction is no prediction: only the text goes through the model beside the rows.
    rows = docs.select(F.struct("*").alias("row"), "text")
    return predict_languages(rows, model).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that near-duplicate links connect."""
    return keep_rows(docs, near_duplicate_groups(docs).where("kept"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret, and n_chars counted anew."""
    clean = redact_secrets(docs, update_ledger(docs, new_ledger(spark)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of one length."""
    return packed_pieces(docs, default_tokenizer())


STAGES = [
    ("language", with_known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
