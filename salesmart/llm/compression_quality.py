"""Text quality by compression: a text resembles what helps to compress it.

One zstandard dictionary is built from good and one from bad labelled text.
Each text is compressed with both, in short pieces, so that a long text is
still measured against the dictionaries rather than against its own beginning.
The difference of the two sizes, divided by their sum, and the share of the
text that remains after compression give the score, by a logistic calibration on
labelled texts that no dictionary holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from salesmart.llm.language_id import held_out
from salesmart.llm.texts import documents
from salesmart.operators.keys import stage

PREDICT_GOOD = 0.7  # score from which a text is called good
SAMPLE = 4000  # labelled texts per label that a model is fitted on, about
PIECE = 512  # bytes compressed at a time
PIECES = 8  # per text that a dictionary is built from, at most
DICTIONARY = 110_000  # bytes
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: Sequence[float]  # of the size difference, of the remaining share, and the constant

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ np.asarray(self.weights[:-1]) + self.weights[-1], -500, 500)))


def _pieces(text: bytes) -> list[bytes]:
    return [text[at:at + PIECE] for at in range(0, len(text), PIECE)]


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY:]


def _compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for data in dictionaries:
        known = zstandard.ZstdCompressionDict(data)
        known.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
    return made


def measure(texts: Sequence[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: (size by bad - size by good) / their sum, and their mean divided by the text's bytes.

    Whole texts are compressed. A null or empty text has no difference and remains whole.
    """
    with_good, with_bad = _compressors(good, bad)
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        a = b = 0
        for piece in _pieces(data):
            a += len(with_good.compress(piece))
            b += len(with_bad.compress(piece))
        out[i] = ((b - a) / (a + b), (a + b) / 2 / len(data)) if data else (0, 1)
    return out


def _measured(good: bytes, bad: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = measure(b["text"].to_pylist(), good, bad)
            yield pa.RecordBatch.from_arrays([b["quality"], *map(pa.array, found.T)], ["quality", "difference", "remaining"])
    return run


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        picked = []
        for text in b["text"].to_pylist():
            pieces = _pieces((text or "").encode("utf-8", "replace"))
            picked.append(pieces[::-(-len(pieces) // PIECES) or 1])
        yield pa.RecordBatch.from_arrays([b["quality"], pa.array(picked, pa.list_(pa.binary()))], ["quality", "pieces"])


def _calibrate(measures: np.ndarray, good: np.ndarray, weight: np.ndarray) -> list[float]:
    """Weights of a ridge logistic regression, by Newton's method.

    As in Platt's scaling, targets stay short of 0 and 1 by what the number of texts cannot tell.
    """
    x = np.column_stack([measures, np.ones(len(measures))])
    good = np.where(good == 1, 1 - 1 / (np.sum(good == 1) + 2), 1 / (np.sum(good == 0) + 2))
    ridge = np.diag([1e-3, 1e-3, 1e-9])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge,
                               x.T @ (weight * (good - p)) - ridge @ w)
        w += step / max(1.0, np.abs(step).max() / 20)
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def fit_quality(labelled: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to ``labelled`` (doc_id, text) with the quality, 1 or 0, that ``labels`` (doc_id, quality) gives them.

    About SAMPLE documents of each label are read, picked by a hash of doc_id;
    what the driver holds is bounded by that and by PIECES. Labels that are
    null or neither 0 nor 1 are left out. Without texts of both labels every
    score is 0.5.
    """
    labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    known = stage(labels.join(labelled.select("doc_id"), "doc_id", "left_semi"), "quality-labels")
    counts = dict(known.groupBy("quality").count().collect())
    if len(counts) < 2:
        return QualityModel(b"", b"", [0.0, 0.0, 0.0])
    turn = "pmod(xxhash64(doc_id), 1000003) / 1000003D"
    share = " ".join(f"WHEN {q} THEN {min(1.0, SAMPLE / n)!r}D" for q, n in counts.items())
    chosen = known.where(f"{turn} < CASE quality {share} END").limit(4 * SAMPLE)
    sample = stage(labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("quality", "text", (F.xxhash64("doc_id", F.lit("part")) % 2 == 0).alias("teaches")), "quality-sample")
    taught = sample.where("teaches").mapInArrow(_samples, "quality int, pieces array<binary>").collect()
    pieces = {q: [p for row in sorted(taught) if row.quality == q for p in row.pieces] for q in counts}
    model = QualityModel(_dictionary(pieces[1]), _dictionary(pieces[0]), [0.0, 0.0, 0.0])
    found = (sample.where("NOT teaches").selectExpr("CAST(quality AS INT) AS quality", "text")
             .mapInArrow(_measured(model.good, model.bad), "quality int, difference double, remaining double").toPandas())
    found = found.sort_values(list(found.columns))
    size = found["quality"].map(found["quality"].value_counts())
    if found["quality"].nunique() == 2:
        # Each label weighs as much as it has documents, not as it was sampled.
        weight = found["quality"].map(counts) / size * len(found) / sum(counts.values())
        model.weights = _calibrate(found[["difference", "remaining"]].to_numpy(), found["quality"].to_numpy(), weight.to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with its score (0 to 1, good texts higher) and predicted (1 from PREDICT_GOOD on).

    Only the column text is read for the score, all of it. Null and empty texts
    are scored alike; equal texts have equal scores.
    """
    names = list(keep)
    schema = StructType([*(docs.schema[c] for c in names), StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = model.score(measure(b["__text"].to_pylist(), model.good, model.bad))
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in names), pa.array(scores), pa.array((scores >= PREDICT_GOOD).astype(np.int32))],
                [*names, "score", "predicted"])

    return docs.select(*[F.col(f"`{c}`") for c in names], F.col("text").alias("__text")).mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model of the labelled ones that are not held out."""
    apart = F.coalesce(held_out(), F.lit(False))
    docs = documents(spark, folder).withColumn("held_out", apart)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = fit_quality(docs.where("NOT held_out"), labels.where(~apart))
    return score_quality(docs, model, ["doc_id", "held_out"])
