"""Toxicity scores from FTRL-proximal logistic regression over hashed words.

Features are the presence of single words, word pairs and pairs with one word between them,
hashed into a fixed number of slots. Each slot has its own learning rate, and an L1 penalty
keeps the weight of most slots at exactly zero, so the model that tasks receive is a short
list of slots and weights however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import held_out, joined, table, words_of

SLOT_BITS = 20
# At most about this many labelled documents are learnt from, taken by a hash of the id.
TRAINING_DOCUMENTS = 20_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 0.0


@dataclass
class Model:
    """Weights of the slots that matter, in slot order, and the constant term."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        dense = np.zeros(1 << SLOT_BITS, np.float32)
        dense[self.slots] = self.weights
        sums = np.array([dense[features(t)].sum(dtype=np.float64) for t in texts], np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + self.bias, -35, 35))))


def features(text: str | None) -> np.ndarray:
    """Distinct slots of a lower-cased text's words, word pairs and pairs that skip a word."""
    _, _, w = words_of((text or "").lower().encode())
    slots = np.concatenate([w, joined(w, 2), joined(w, 2, step=2)]) >> np.uint64(64 - SLOT_BITS)
    return np.unique(slots.astype(np.int32))


def learn(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> Model:
    """Fit the model to (slots, label) examples, one at a time, in the order given."""
    n, z = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    bias = bias_n = 0.0

    def weight(z, n):
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(epochs):
        for slots, label in examples:
            zi, ni = z[slots], n[slots]
            w = weight(zi, ni)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            z[slots] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[slots] = ni + g * g
            bias_n += g * g
            bias -= ALPHA * g / (BETA + bias_n ** 0.5)
    w = weight(z, n)
    slots = np.flatnonzero(w)
    return Model(slots.astype(np.int32), w[slots].astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from the labelled documents outside the held-out fifth.

    If there are more than ``limit`` of them, a hash of the id picks about that many. One task
    learns from this bounded sample; only the non-zero weights return to the caller. Labels
    other than 0 and 1 are left out, and of repeated labels of an id the highest counts.
    Without any labelled document the model calls nothing toxic.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, limit / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.select("doc_id", "text").join(known, "doc_id")

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"at": b.doc_id, "slots": [features(t).tobytes() for t in b.text], "toxic": b.toxic})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(np.frombuffer(s, np.int32), t) for b in batches for s, t in zip(b.slots, b.toxic)]
        m = learn(examples)
        yield pd.DataFrame({"slots": [m.slots.tobytes()], "weights": [m.weights.tobytes()], "bias": [m.bias]})

    ready = sample.mapInPandas(slots, "at long, slots binary, toxic int")
    ready = ready.repartition(1).sortWithinPartitions(F.xxhash64("at"), "slots")
    row = ready.mapInPandas(fit, "slots binary, weights binary, bias double").first()
    if row is None:
        return Model(np.zeros(0, np.int32), np.zeros(0, np.float32), -1.0)
    return Model(np.frombuffer(row.slots, np.int32), np.frombuffer(row.weights, np.float32), row.bias)


def with_score(docs: DataFrame, model: Model, name: str = "score", text: str = "text") -> DataFrame:
    """Add the probability that each whole text is toxic; null and empty texts get the base rate."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return sent.value.score(texts)

    return docs.withColumn(name, score(F.col(text)))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Leave out the documents whose score reaches ``threshold``; all columns stay as they are."""
    scored = with_score(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    scored = with_score(docs, train(docs, table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
