"""Source vocabularies against plain counting. All texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from refinery.llm import source_terms


def plain_divergence(rows):
    """The same rows from whole-corpus counters and Python's integers."""
    occurrences, documents, groups = Counter(), Counter(), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in terms]
        occurrences.update((lang, source, term) for term in terms)
        documents.update((lang, term) for term in set(terms))
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = sorted(term for (of, term), n in documents.items() if of == lang and n >= 10)
        counts = {source: [occurrences[lang, source, term] for term in kept] for of, source in groups if of == lang}
        share = lambda row: [1 + 10**9 * (n + 2) // (sum(row) + 2 * len(kept)) for n in row]
        far = lambda p, q: (p - q) ** 2 // (p + q)
        shares = {source: share(row) for source, row in counts.items()}
        whole = share([sum(column) for column in zip(*counts.values())])
        for source, own in shares.items():
            pairs = [(-sum(map(far, own, shares[other])), other.encode(), other) for other in shares if other != source]
            terms = [(-far(p, q), t.encode(), t) for p, q, t, n in zip(own, whole, kept, counts[source]) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_of_odd_rows(spark):
    random.seed(2)
    words = ["The", "the", "Ärger", "ärger", "co-operation", "x", "internationalisation", "internationalism", "日本", "é", "a1b"]
    rows = [(" ".join(random.choices(words[i % 4:], k=random.randint(0, 30))), random.choice(["en", "de", None]),
             random.choice(["s1", "s2", "S2", None])) for i in range(300)]
    rows += [(None, "en", "s1"), ("", "en", "silent"), (None, "xx", "a"), ("rare", "xx", "b"), (rows[0])] * 2
    rows += [("long " * 50_000 + "Ärger", "en", "s1"), ("only source", "yy", None)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, source string, term string, total int")
    assert sorted(map(tuple, source_terms.source_divergence(docs.repartition(5)).collect())) == plain_divergence(rows)
    assert source_terms.source_divergence(docs.limit(0)).count() == 0


def test_shares_don_t_overflow():
    counts = np.array([0, 7, 10**15])
    total = int(counts.sum())
    assert source_terms.shares(counts, total, 3).tolist() == [1 + 10**9 * (n + 2) // (total + 6) for n in counts.tolist()]


def test_a_full_slice_of_texts_is_counted_in_little_memory():
    text = b" ".join(b"%c%c%c%c" % (97 + i % 26, 97 + i // 26 % 26, 97 + i // 676 % 26, 97 + i % 7) for i in range(2000))
    texts = pa.array([text] * (source_terms.SORTED_BYTES // len(text)), pa.binary())
    tracemalloc.start()
    _, _, occurrences, _ = source_terms.counted_terms(texts, np.zeros(len(texts), dtype=np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert occurrences.sum() == 2000 * len(texts)
    assert peak < 160 << 20
