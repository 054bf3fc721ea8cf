"""The backoff model against a plain one that counts in dictionaries and recurses word by word."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from refinery.llm import katz


def plain_scores(texts, order):
    """log10 probability of each text, and the model's P(word | context)."""
    split = {i: [*(text or "").lower().split(), "\n"] for i, text in texts.items()}
    counts = [Counter() for _ in range(order)]
    for i, found in split.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            padded = ["\n", *found]
            for end in range(2, len(padded) + 1):
                for length in range(1, order + 1):
                    if length <= end and (length > 1 or end > 1):
                        counts[length - 1][tuple(padded[end - length:end])] += 1
    tokens = sum(counts[0].values())
    factors = [katz.discounts(np.array([sum(n == times for n in c.values()) for times in range(7)])) for c in counts]
    factor = lambda gram: factors[len(gram) - 1][min(counts[len(gram) - 1][gram], 6)]
    single = {w: factor((w,)) * n / (tokens + 1) for (w,), n in counts[0].items()}

    def probability(word, context):
        if not context:
            return single.get(word, 1 - sum(single.values()))
        seen = {g[-1]: factor(g) * n / (counts[len(context) - 1][context] + 1)
                for g, n in counts[len(context)].items() if g[:-1] == context}
        if word in seen:
            return seen[word]
        weight = (1 - sum(seen.values())) / (1 - sum(probability(w, context[1:]) for w in seen))
        return weight * probability(word, context[1:])

    scores = {}
    for i, found in split.items():
        padded = ["\n", *found]
        scores[i] = sum(math.log10(probability(padded[at], tuple(padded[max(0, at - order + 1):at]) if order > 1 else ()))
                        for at in range(1, len(padded)))
    return scores, probability, [w for (w,) in counts[0]]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_model(spark, order):
    draw = random.Random(order)
    texts = {i: " ".join(draw.choices("a B c d e f g".split(), [9, 7, 5, 3, 2, 1, 1], k=draw.randrange(25))) for i in range(40)}
    texts |= {50: None, 51: "", 52: "never seen before", 53: texts[3], 54: "a b " * 30}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    expected, probability, known = plain_scores(texts, order)
    rows = {r["doc_id"]: r["score"] for r in katz.text_scores(table, order).collect()}
    assert rows == pytest.approx(expected, abs=1e-9)
    for context in [(), ("a",), ("b", "a"), ("a", "b", "c"), ("never", "seen")]:
        if len(context) < order:
            assert sum(probability(w, context) for w in [*known, "unknown"]) == pytest.approx(1)


def test_empty_texts_alone(spark):
    table = spark.createDataFrame([(i, "") for i in range(9)], "doc_id long, text string")
    assert all(math.isfinite(r["score"]) for r in katz.text_scores(table).collect())


def test_a_full_bucket_of_keys_is_counted_in_little_memory():
    chunks, rows = 40, []
    size = katz.BUCKET_TOKENS // chunks
    for chunk in range(chunks):
        keys = (np.arange(size, dtype=np.uint64) * np.uint64(3) + np.uint64(chunk)) << np.uint64(20)
        counts = np.full(size, 2, dtype=np.uint32)
        rows.append({"bucket": 0, "chunk": chunk, "length": 2, "keys": katz.pack_keys(keys), "counts": katz.pack(counts)})
    table = pa.Table.from_pylist(rows)
    tracemalloc.start()
    counted = katz.count_bucket(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(counted["totals"][chunks].as_py(), np.int64)[-1] == size * chunks
    assert peak < 160 << 20


def test_shuffled_counts_are_freed_before_texts_are_scored(spark, monkeypatch):
    draw, score, left = random.Random(7), katz.score_chunks, []
    texts = [(i, " ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=120))) for i in range(90)]
    blocks = Path(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0])
    shuffled = lambda: set(blocks.rglob("shuffle_*.data"))
    before = shuffled()
    monkeypatch.setattr(katz, "score_chunks", lambda *given: left.extend(file.stat().st_size for file in shuffled() - before) or score(*given))
    katz.text_scores(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    # Only the sum of the texts' sizes may still be there.
    assert sum(left) < 10_000


def test_a_context_shared_by_chunks_is_packed_once_for_all_its_texts():
    # 40 texts back off from each of 500 contexts.
    keys = np.arange(500, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owners, context = np.repeat(np.arange(40, dtype=np.int32), 500), np.tile(np.arange(500, dtype=np.int32), 40)
    rows = katz.pack_contexts(owners, keys, context, np.full(500, 0.5), np.full(500, 0.25), 4)
    assert [row["bucket"] for row in rows] == [0, 1, 2, 3]
    assert sum(len(katz.unpack_keys(row["contexts"])) for row in rows) == 500
    assert sum(len(value) for row in rows for value in row.values() if isinstance(value, bytes)) < 2 * len(context)
