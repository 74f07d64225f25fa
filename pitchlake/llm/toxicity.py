"""Toxicity scores from a linear classifier on character n-grams.

Training takes a bounded sample of labelled documents.  For every hashed n-gram the
naive Bayes log-count ratio says how much likelier toxic documents contain it.  The
n-grams that tell the classes apart best become the features; each is scaled by its
ratio, and a logistic regression weighs them against each other.  Scores use the
text alone, all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.arrow import texts
from pitchlake.llm.ngram_model import fit_logistic, gram_buckets
from pitchlake.session import written_table

SIZES, BITS = (3, 4, 5, 6), 20


@dataclass
class ToxicityModel:
    """``slots`` gives each n-gram bucket its feature (-1: none), ``weights`` the features' weights."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: bytes) -> float:
        total = self.intercept + self.weights[_features(text, self.slots)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _lowered(text: bytes) -> bytes:
    return b" " + text.decode().lower().encode() + b" "


def _features(text: bytes, slots: np.ndarray) -> np.ndarray:
    """The features that the text contains, each once."""
    found = [np.unique(s[s >= 0]) for s in (slots[g] for g in gram_buckets(_lowered(text), SIZES, BITS))]
    return np.unique(np.concatenate([*found, np.empty(0, slots.dtype)]))


def _contrast(sample: DataFrame, least_docs: int, most_features: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that tell the classes apart best, and their log-count ratios."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << BITS), np.int32)
        for part in parts:
            for text, label in zip(texts(part["text"]), part["label"].to_pylist()):
                seen = np.zeros(1 << BITS, bool)
                for grams in gram_buckets(_lowered(text), SIZES, BITS):
                    seen[grams] = True
                held[label] += seen
        some = np.flatnonzero(held.sum(axis=0))
        for at in range(0, some.size, 100_000):
            these = some[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(these), pa.array(held[0, these]), pa.array(held[1, these])], ["bucket", "clean", "toxic"])

    docs = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = (float(docs.get(k, 0)) for k in (0, 1))
    p, q = (F.col("toxic") + 1.0) / F.lit(toxic + 2), (F.col("clean") + 1.0) / F.lit(clean + 2)
    spread = F.sqrt(p * (1 - p) / F.lit(toxic + 2) + q * (1 - q) / F.lit(clean + 2))
    best = (
        sample.mapInArrow(count, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= least_docs)
        .select("bucket", F.log(p / q).alias("ratio"), F.abs((p - q) / spread).alias("contrast"))
        .orderBy(F.desc("contrast"), "bucket")
        .limit(most_features)
        .collect()
    )
    return np.array([r.bucket for r in best], np.int64), np.array([r.ratio for r in best], float)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_rows: int = 20_000,
    least_docs: int = 5,
    most_features: int = 1000,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Fits a model on at most ``most_rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored, and so are ids whose labels disagree.
    Without documents of both classes the model scores every text alike, by the
    share of toxic labels."""
    wanted = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("most"))
        .where("label = most")
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_rows)
        .select("id", F.col("label").cast("int").alias("label"))
    )
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # at most ``most_rows`` rows of two numbers, so a broadcast of known size
    sample = written_table(text.join(F.broadcast(wanted), "id").select("text", "label"), "toxicity-sample")
    buckets, ratios = _contrast(sample, least_docs, most_features)
    slots = np.full(1 << BITS, -1, np.int16)
    slots[buckets] = np.arange(buckets.size)

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [_features(t, slots).astype(np.int16).tobytes() for t in texts(part["text"])]
            yield pa.RecordBatch.from_arrays([part["label"], pa.array(found, pa.binary())], ["label", "features"])

    rows = sample.mapInArrow(extract, "label int, features binary").orderBy("label", "features").collect()
    y = np.array([r.label for r in rows], float)
    if not 0 < y.sum() < y.size:
        return ToxicityModel(slots, np.zeros(buckets.size), 6.0 * (2 * y.mean() - 1) if y.size else -6.0)
    weights, intercept = fit_logistic([np.frombuffer(r.features, np.int16) for r in rows], y, ratios, np.ones(y.size), penalty)
    return ToxicityModel(slots, weights, intercept)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of its texts (0 to 1; NULL counts as empty) in ``score_col``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the input

    @F.pandas_udf("double")
    def toxicity(text):
        return text.map(lambda t: sent.value.score((t or "").encode()))

    return docs.withColumn(score_col, toxicity(F.col(text_col)))
