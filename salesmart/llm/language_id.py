"""Language identification with a string kernel.

A text is the set of its character n-grams of one to three characters (the
blended spectrum); the kernel of two texts is the number of n-grams that both
hold, divided by the root of their set sizes. A few labelled texts serve as
Nyström landmarks: every text is described by its kernel values with them, and
one ridge regression per language, against the rest, is fitted on that
description. Scoring is two matrix products for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from salesmart.llm.texts import documents

UNKNOWN = "und"
HASH_BITS = 20
SAMPLE = 400  # labelled texts per language that a model is fitted on, at most
LANDMARKS = 40  # of those, per language
LANGUAGES = 500  # a model tells apart at most so many


@dataclass
class KernelModel:
    languages: list[str]
    columns: np.ndarray  # n-gram hash -> column + 1 of the landmarks' n-grams, or 0
    landmarks: np.ndarray  # columns x landmarks
    weights: np.ndarray  # landmarks x languages

    def scores(self, presence: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One score per language for texts given by the landmark n-grams they hold."""
        kernel = presence @ self.landmarks / np.sqrt(np.maximum(sizes, 1))[:, None]
        return kernel.astype(np.float32) @ self.weights


def _seen(text: str, marks: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams in the whole text; ``marks`` is scratch space and comes back clean.

    Only letters count: whatever stands between them is one gap.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[np.minimum(points, 0x1FFFF)]
    kept = letters.copy()
    kept[1:] |= letters[:-1]  # the first character of every gap stands for it
    points = np.where(letters, points, 32)[kept].astype(np.uint32)
    points = np.concatenate([[np.uint32(32)], points, [np.uint32(32)]]).astype(np.uint32)
    shift = np.uint32(32 - HASH_BITS)
    code = points * np.uint32(0x9E3779B1)
    found = []
    for n in (1, 2, 3):
        at = code[:len(code) - n + 1].copy()
        for i in range(1, n):
            at = (at ^ (at >> np.uint32(15))) * np.uint32(0x85EBCA6B) + code[i:len(code) - n + 1 + i]
        found.append((at * np.uint32(0xC2B2AE35)) >> shift)
    for f in found:
        marks[f] = True
    if len(points) * 20 > len(marks):
        grams = np.flatnonzero(marks)
    else:
        grams = np.unique(np.concatenate(found))
    marks[grams] = False
    return grams


_table: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _table:
        _table.append(np.array([chr(c).isalpha() for c in range(0x20000)]))
    return _table[0]


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _labelled_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    marks = np.zeros(1 << HASH_BITS, bool)
    for b in batches:
        own = b[[_has_letter(t) for t in b["text"]]]
        yield pd.DataFrame({"lang": own["lang"], "grams": [_seen(t, marks).astype("<i4").tobytes() for t in own["text"]]})


def fit_languages(labelled: DataFrame, ridge: float = 0.01) -> KernelModel:
    """Fit a model to (doc_id, text, lang) rows.

    The fit uses at most SAMPLE texts of each language, picked by a hash of
    doc_id and read whole; this bound is what the driver holds. Rows without
    a label or a letter are left out. Without any usable row the model knows
    no language and calls every text ``und``.
    """
    known = labelled.where("lang is not null").select("doc_id", "lang")
    # Ids alone are ranked, so no text is shuffled to choose the sample.
    ranked = known.selectExpr("doc_id", "lang", "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(doc_id), doc_id) r")
    chosen = ranked.where(F.col("r") <= SAMPLE).select("doc_id").distinct().limit(SAMPLE * LANGUAGES)
    sample = (labelled.where("lang is not null").join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
              .mapInPandas(_labelled_grams, "lang string, grams binary").toPandas())
    sample = sample.sort_values(["lang", "grams"], kind="stable").reset_index(drop=True)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return KernelModel([], np.zeros(1 << HASH_BITS, np.int32), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    grams = [np.frombuffer(g, "<i4") for g in sample["grams"]]
    marks = np.concatenate([np.flatnonzero(sample["lang"] == x)[:LANDMARKS] for x in languages])
    held = np.bincount(np.concatenate([grams[i] for i in marks]), minlength=1 << HASH_BITS)
    # An n-gram of one landmark alone says little about a language, unless there are few landmarks.
    used = np.flatnonzero(held >= (2 if len(marks) > 8 else 1))
    columns = np.zeros(1 << HASH_BITS, np.int32)
    columns[used] = np.arange(1, len(used) + 1)
    landmarks = presence([grams[i] for i in marks], columns).T / np.sqrt([max(1, len(grams[i])) for i in marks])
    model = KernelModel(languages, columns, landmarks.astype(np.float32), np.zeros((len(marks), len(languages)), np.float32))
    kernel = np.concatenate([presence(grams[i:i + 256], columns) @ model.landmarks for i in range(0, len(grams), 256)])
    kernel = (kernel / np.sqrt([max(1, len(g)) for g in grams])[:, None]).astype(np.float64)
    inner = kernel[marks]
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    features = kernel @ whiten
    targets = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages)[None], 1.0, -1.0)
    weight = 1 / np.array([(sample["lang"] == x).sum() for x in sample["lang"]])[:, None]
    fitted = np.linalg.solve(features.T @ (features * weight) + ridge / len(features) * np.eye(features.shape[1]),
                             features.T @ (targets * weight))
    model.weights = (whiten @ fitted).astype(np.float32)
    return model


def presence(grams: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """0/1 rows: which of the landmarks' n-grams each text holds."""
    out = np.zeros((len(grams), int(columns.max(initial=0)) + 1), np.float32)
    for row, g in zip(out, grams):
        row[columns[g]] = 1
    return out[:, 1:]


def predict_languages(docs: DataFrame, model: KernelModel) -> DataFrame:
    """``docs`` with lang_pred and score in place of any columns of those names.

    Only the column text is read. Null texts and texts without a letter are
    ``und`` with score 0. The score is the winner's share among the languages.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by LANDMARKS and HASH_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, marks = sent.value, np.zeros(1 << HASH_BITS, bool)
        for b in batches:
            texts, names, scores = b["text"].to_pylist(), np.full(len(b), UNKNOWN, object), np.zeros(len(b))
            own = np.flatnonzero([_has_letter(t) for t in texts]) if m.languages else []
            for at in range(0, len(own), 256):
                part = own[at:at + 256]
                grams = [_seen(texts[i], marks) for i in part]
                out = m.scores(presence(grams, m.columns), np.array([len(g) for g in grams]))
                share = np.exp(4 * (out - out.max(1, keepdims=True)))
                names[part] = np.array(m.languages, object)[out.argmax(1)]
                scores[part] = 1 / share.sum(1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*b.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def held_out() -> F.Column:
    """A quarter of the documents, by a checksum of their id, that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model of the documents that are not held out."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(~F.coalesce(held_out(), F.lit(False))).select("doc_id", "text", "lang"))
    flagged = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return predict_languages(flagged, model).select("doc_id", "held_out", "lang_pred", "score")
