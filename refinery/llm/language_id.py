"""The language of texts, by error-correcting output codes over character n-grams.

Every language has a codeword of bits. For each bit a binary classifier tells
from a text's n-grams which half of the languages it belongs to. The answers,
weighted by how well each classifier knows each language, pick the nearest
codeword, so that a few wrong bits do no harm. A text that lies almost as near
to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 14
HASH_SHIFT = np.uint32(32 - 14)
GRAM_SIZES = (2, 3, 4)
SEGMENT_CHARS = 1 << 20

# The classifiers are fitted on so many labelled texts at most, an equal number for each language, none of them
# longer than the limit. Beyond so many languages, those with the fewest documents are not learned.
SAMPLE_TEXTS, SAMPLE_BYTES, MAX_LANGUAGES = 2400, 1 << 16, 120
RIDGE = 0.1
# Up to so many languages, codewords have a bit for every way to split them in two.
ALL_SPLITS = 6
CODE_DRAWS = 200
# The nearest codeword's share of the evidence below which a text is ambiguous; one half is a tie.
CLEAR_SCORE = 0.6

LETTER = regex.compile(r"\p{L}")
# ASCII characters that are no letters separate words.
SEPARATED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """Occurrences of a text's character n-grams by bucket, case ignored."""
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text), SEGMENT_CHARS):
        part = text[start:start + SEGMENT_CHARS].lower().encode("utf-8", "replace").translate(SEPARATED)
        data = np.frombuffer(b" " + part + b" ", dtype=np.uint8).astype(np.uint32)
        code = data[:-1] * np.uint32(0x01000193) ^ data[1:]
        for size in GRAM_SIZES:
            if size > 2:
                code = code[:-1] * np.uint32(0x01000193) ^ data[size - 1:]
            counts += np.bincount((code * np.uint32(0x9E3779B1)) >> HASH_SHIFT, minlength=BUCKETS)
    return counts


def features(text: str) -> np.ndarray:
    """Square roots of the n-gram frequencies, a vector of length one."""
    counts = gram_counts(text)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of -1 and 1 per language: all splits for few languages, else the random code with the farthest rows."""
    if languages <= ALL_SPLITS:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    random, best, widest = np.random.default_rng(seed), None, -1
    bits = int(np.ceil(10 * np.log2(languages)))
    for _ in range(CODE_DRAWS):
        code = random.choice([-1.0, 1.0], size=(languages, bits))
        apart = (bits - code @ code.T) / 2 + bits * np.eye(languages)
        if apart.min() > widest and (abs(code.sum(axis=0)) < languages).all():
            best, widest = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Languages with their codewords, each bit's classifier, and how far each language trusts each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decide(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest language and score of every row of classifier outputs; the score of a tie is one half."""
        loss = np.exp(-np.clip(answers, -3, 3)[:, None, :] * self.code[None])
        far = (loss * self.trust[None]).sum(axis=2)
        nearest = far.argmin(axis=1)
        if len(self.languages) < 2:
            return nearest, np.ones(len(answers))
        first, second = np.partition(far, 1, axis=1)[:, :2].T
        return nearest, second**2 / (first**2 + second**2)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language and score of every text; ``UNDETERMINED`` with score 0 for one without a letter."""
        known = [i for i, text in enumerate(texts) if self.languages and text and LETTER.search(text)]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        for start in range(0, len(known), 256):
            some = known[start:start + 256]
            nearest, score = self.decide(np.stack([features(texts[i]) for i in some]) @ self.weights)
            for i, language, value in zip(some, nearest.tolist(), score.tolist()):
                names[i], scores[i] = self.languages[language], value
        return names, scores


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fits one regularised least-squares classifier per bit of the codewords.

    A bit's trust for a language is the share of its texts that the classifier
    gets right when that text is left out of its training.
    """
    languages = sorted(set(labels))
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((BUCKETS, code.shape[1]), np.float32), np.ones(code.shape))
    owner = np.searchsorted(languages, labels)
    rows = np.stack([features(text) for text in texts])
    wanted = code[owner]
    inverse = np.linalg.inv((rows @ rows.T).astype(np.float64) + RIDGE * np.eye(len(rows)))
    strengths = inverse @ wanted
    left_out = wanted - strengths / np.diag(inverse)[:, None]
    right = (left_out * wanted > 0).astype(np.float64)
    hits = np.stack([right[owner == i].mean(axis=0) for i in range(len(languages))]) + 1e-3
    return LanguageModel(
        languages, code, rows.T @ strengths.astype(np.float32), hits / hits.sum(axis=1, keepdims=True)
    )


def labelled_sample(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Texts and languages to learn from: the first of each language in a pseudorandom order of ids."""
    known = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") <= SAMPLE_BYTES)).where(
        F.col("text").rlike(r"\p{L}")
    )
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not frequent:
        return [], []
    each = SAMPLE_TEXTS // len(frequent)
    order = F.xxhash64("doc_id")
    # About twice the texts wanted of each language, by hash, so that no task sorts a whole language.
    near = reduce(or_, [
        (F.col("lang") == row["lang"]) & (order <= min(int(2**65 * each / row["count"]) - 2**63, 2**63 - 1)) for row in frequent
    ])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_order", "doc_id"))
    picked = (
        known.where(near).select("lang", "doc_id", order.alias("_order")).withColumn("_place", place)
        .where(F.col("_place") <= each).select(F.col("doc_id").alias("_id")).distinct()
    )
    # At most SAMPLE_TEXTS ids. Where ids repeat, the sample is cut to its size again.
    rows = known.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("doc_id", "lang", "text")
    rows = rows.orderBy("doc_id", "lang", "text").limit(SAMPLE_TEXTS).collect()
    return [row["text"] for row in rows], [row["lang"] for row in rows]


def with_language(docs: DataFrame, model: LanguageModel, *columns: str) -> DataFrame:
    """The columns ``columns`` of ``docs`` with the predicted ``lang_pred``, its ``score`` and whether it is ``ambiguous``.

    A missing text and one without a letter are ``UNDETERMINED``, with score 0
    and ambiguous; so are all texts of a model that learned no language. Equal
    texts get equal answers, an empty table gives no rows, and columns named
    like the new ones are replaced. A task holds one whole text at a time.
    """
    added = ("lang_pred", "score", "ambiguous")
    columns = [name for name in columns if name not in added]
    rows = docs.select(*columns, F.col("text").cast("string").cast("binary").alias("_bytes"))
    schema = rows.drop("_bytes").schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column("_bytes"):
                found = text.as_py()
                name, score = model.predict([None if found is None else found.decode("utf-8", "replace")])
                names += name
                scores += score
            new = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array([s < CLEAR_SCORE for s in scores])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*columns, *added])

    return rows.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's language is kept from training, to measure the model on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their predicted language, by a model of those that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    model = train(*labelled_sample(docs.where(~held_out())))
    return with_language(docs, model, "doc_id").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )
