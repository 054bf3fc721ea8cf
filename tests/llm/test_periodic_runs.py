"""Periodic runs of words against a search that tries every period. All texts are made up for the tests."""

import random

import numpy as np

from refinery.llm import periodic_runs


def plain_runs(words, min_length=6, exponent=4):
    """Runs by start and period, from comparing the words with themselves at every distance."""
    found, n = [], len(words)
    for period in range(1, n // exponent + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(min_length, exponent * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_texts():
    random.seed(4)
    for _ in range(400):
        texts = []
        for _ in range(random.randint(0, 4)):
            words, letters = [], random.choice([1, 2, 3, 5])
            for _ in range(random.randint(0, 6)):
                block = [random.randrange(letters) for _ in range(random.randint(1, 7))]
                words += (block * random.randint(1, 7))[:random.randint(1, 40)]
            texts.append(words)
        flat = np.array([word for words in texts for word in words], dtype=np.int64)
        expected, shift = [], 0
        for words in texts:
            expected += [(start + shift, length, period) for start, length, period in plain_runs(words)]
            shift += len(words)
        sizes = np.array([len(words) for words in texts], dtype=np.int64)
        assert [tuple(row) for row in periodic_runs.find_runs(flat, sizes).tolist()] == expected


def test_odd_rows_and_clashing_columns(spark):
    tail = "x y " * 5 + "z"
    texts = [None, "", " \n\t", "one two", "a " * 6, "a " * 5, "ä b " * 6, "start " + tail, "start " + tail,
             "w " * 200_000, " ".join(map(str, range(50_000)))]
    rows = [(i, text, "kept", "replaced", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _task string, runs string, collapsed int")
    found = periodic_runs.with_runs(docs, *[c for c in docs.columns if c != "text"]).orderBy("doc_id").collect()
    assert [(row["collapsed"], [tuple(run) for run in row["runs"]]) for row in found] == [
        ("", []), ("", []), ("", []), ("one two", []), ("a", [(0, 6, 1)]), ("a a a a a", []), ("ä b", [(0, 6, 1)]),
        ("start x y z", [(1, 10, 2)]), ("start x y z", [(1, 10, 2)]), ("w", [(0, 200_000, 1)]), (texts[-1], []),
    ]
    assert {row["_task"] for row in found} == {"kept"}
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
    digests = {row["doc_id"]: row for row in periodic_runs.run_digests(docs).collect()}
    assert digests[0]["n_runs"] == 0 and digests[0]["start"] is None and digests[0]["runs_sha256"]
    assert tuple(digests[7])[1:6] == (1, 1, 10, 2, 5000)
