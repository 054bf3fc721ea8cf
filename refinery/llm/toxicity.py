"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, hashed to a fixed number of
buckets that each have a small vector. The vectors of a window of a few words
are averaged and go through a linear softmax; vectors and softmax are trained
together. A misspelt insult shares most n-grams with the right spelling, so it
scores high without having been seen.

Labels belong to whole texts, while insults take up a few words. Training
therefore weights a toxic text's windows by their current scores, and a text
scores as high as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.tables import read_table

BUCKETS = 1 << 17
DIMENSIONS = 8
GRAM_SIZES = (4, 6, 8)
WINDOW_WORDS = 2
# Neutral n-grams that every window's average includes, so that a window of one short word isn't extreme.
NEUTRAL_GRAMS = 16
SEGMENT_BYTES = 1 << 20
TOXIC_SCORE = 0.7

# The model is fitted on so many labelled texts of each class at most, none of them longer than the limit.
SAMPLE_TOXIC, SAMPLE_CLEAN, SAMPLE_BYTES = 1500, 3000, 1 << 16
EPOCHS = 3
BATCH_TEXTS = 24
LEARNING_RATE = 0.5

# Every ASCII byte but letters and digits separates words.
SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def text_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's character n-grams, word ends included, and the window that each lies in."""
    data = np.frombuffer(b" " + text.lower().translate(SEPARATED) + b" ", dtype=np.uint8)
    space = data == 32
    spaces = np.cumsum(space, dtype=np.int32)
    words = np.cumsum(~space[1:] & space[:-1], dtype=np.int32)
    codes = data.astype(np.uint32)
    buckets, windows = [], []
    for size in GRAM_SIZES:
        count = len(data) - size + 1
        if count <= 0:
            continue
        code = np.full(count, size, dtype=np.uint32)
        for i in range(size):
            code = code * np.uint32(0x01000193) ^ codes[i:i + count]
        code ^= code >> np.uint32(15)
        inside = np.flatnonzero(spaces[size - 2:size - 2 + count] == spaces[:count])
        buckets.append((code[inside] & np.uint32(BUCKETS - 1)).astype(np.int32))
        windows.append((words[inside] - 1) // WINDOW_WORDS)
    if not buckets:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
    return np.concatenate(buckets), np.concatenate(windows)


@dataclass
class ToxicityModel:
    """Each bucket's contribution to the log-odds of its window, and the scale that turns log-odds into scores."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    middle: float = 0.0

    def log_odds(self, text: bytes) -> float:
        """The log-odds of a text's worst window; those of no evidence for a text without words."""
        worst, start = [], 0
        while start < len(text):
            end = start + SEGMENT_BYTES
            end = len(text) if end >= len(text) else max(text.rfind(b" ", start, end), start) + 1
            end = end if end > start + 1 else min(start + SEGMENT_BYTES, len(text))
            buckets, windows = text_grams(text[start:end])
            if len(buckets):
                sums = np.bincount(windows, self.weights[buckets])
                worst.append((sums / (np.bincount(windows) + NEUTRAL_GRAMS)).max())
            start = end
        return float(max(worst, default=0.0)) + self.bias

    def score(self, text: bytes | None) -> float:
        odds = self.slope * (self.log_odds(text or b"") - self.middle)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train(texts: list[bytes], toxic: list[int], seed: int = 3) -> ToxicityModel:
    """Fits vectors and softmax on labelled texts; without texts of both classes, all texts score alike and low."""
    labels = np.array(toxic, dtype=np.int64)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 1.0, 5.0)
    random = np.random.default_rng(seed)
    vectors, seen = np.zeros((BUCKETS, DIMENSIONS)), np.full((BUCKETS, DIMENSIONS), 1e-6)
    softmax, bias = random.standard_normal((DIMENSIONS, 2)), np.zeros(2)
    for epoch in range(EPOCHS):
        sharpness = 2.0 * epoch
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH_TEXTS):
            chosen = order[start:start + BATCH_TEXTS]
            buckets, windows, owners = [], [], []
            for text in chosen:
                found, places = text_grams(texts[text])
                if len(found):
                    buckets.append(found)
                    windows.append(places + len(owners))
                    owners += [text] * (int(places.max()) + 1)
            if not owners:
                continue
            buckets, windows, owners = np.concatenate(buckets), np.concatenate(windows), np.array(owners)
            counts = np.bincount(windows, minlength=len(owners)) + NEUTRAL_GRAMS
            means = np.stack([np.bincount(windows, vectors[buckets, d], len(owners)) for d in range(DIMENSIONS)], axis=1)
            means /= counts[:, None]
            logits = means @ softmax + bias
            odds = logits[:, 1] - logits[:, 0]
            # A text's windows share its weight: by score, for clean texts one half evenly.
            heat = np.exp(np.clip(sharpness * odds, -30, 30))
            by_text = lambda values: values / np.bincount(owners, values, len(texts))[owners]
            share, even = by_text(heat), by_text(np.ones(len(owners)))
            share = np.where(labels[owners] == 1, share, (share + even) / 2)
            chance = 1 / (1 + np.exp(-odds))
            slope = (share * (chance - labels[owners]) / len(chosen))[:, None] * np.array([[-1.0, 1.0]])
            steps = (slope @ softmax.T / counts[:, None])
            softmax -= LEARNING_RATE * means.T @ slope
            bias -= LEARNING_RATE * slope.sum(axis=0)
            for d in range(DIMENSIONS):
                change = np.bincount(buckets, steps[windows, d], BUCKETS)
                seen[:, d] += change**2
                vectors[:, d] -= LEARNING_RATE * change / np.sqrt(seen[:, d])
    model = ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
    return calibrated(model, np.array([model.log_odds(text) for text in texts]), labels)


def calibrated(model: ToxicityModel, odds: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Puts the threshold score midway between the clean texts' high and the toxic texts' low log-odds."""
    clean, bad = np.quantile(odds[labels == 0], 0.998), np.quantile(odds[labels == 1], 0.05)
    model.slope = float(4 / max(abs(bad - clean), 1e-3))
    model.middle = float((clean + bad) / 2 - np.log(TOXIC_SCORE / (1 - TOXIC_SCORE)) / model.slope)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], list[int]]:
    """Labelled texts to learn from: the first of each class in a pseudorandom order of ids.

    ``labels`` has ``doc_id`` and ``toxic``.
    """
    known = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("_id"), "toxic")
    picked = [
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("_id"), "_id").limit(size)
        for value, size in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))
    ]
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).where(
        F.octet_length("text") <= SAMPLE_BYTES
    )
    rows = texts.join(sample, F.col("doc_id") == F.col("_id")).orderBy("doc_id", "text").select("text", "toxic").collect()
    return [bytes(row["text"]) for row in rows], [row["toxic"] for row in rows]


def with_toxicity(docs: DataFrame, model: ToxicityModel, *columns: str) -> DataFrame:
    """The columns ``columns`` of ``docs`` and the ``score`` of ``text``, which replaces a column of that name.

    A missing or empty text, like one without letters, scores as one without
    evidence. Equal texts score alike, and an empty table gives no rows.
    """
    columns = [name for name in columns if name != "score"]
    rows = docs.select(*columns, F.col("text").cast("string").cast("binary").alias("_bytes"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column("_bytes")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*columns, "score"])

    return rows.mapInArrow(score, rows.drop("_bytes").schema.add("score", "double"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training, to measure the model on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model fitted on a sample of the labels that aren't held out."""
    return train(*labelled_sample(docs, labels.where(~held_out())))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their toxicity score and whether it reaches the threshold."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity_model(docs, read_table(spark, base_dir, "labels"))
    return with_toxicity(docs, model, "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
