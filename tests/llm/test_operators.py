"""Text corpus operators on small tables with odd rows, against plain Python. All texts are made up for the tests."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from refinery.llm import (
    katz, mixing, packing, quality_rules, sharding, simhash, token_files, tokens, toxicity, vector_search,
    web_archive,
)

LONG = " ".join(f"word{i % 900}" for i in range(30_000))
TEXTS = [None, "", " ", "One  two\n three.", "One  two\n three.", "ÄÖ ÄÖ ÄÖ ÄÖ ÄÖ", "<|endoftext|> it's", LONG, "x" * 5000,
         "one two three four five", "日本語 の 文", "\x1c a\x1d b"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, score string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 == 0 else f"s{i % 3}", 1, "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_special_tokens_in_texts():
    vocabulary = packing.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "a  b <|endof text|> c"]
    for plain in (False, True):
        tokenizer.encode_special_tokens = plain
        encoder = tokens.TextEncoder(vocabulary, plain)
        for text in texts:
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == expected


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_files_hold_every_text(docs, encoded, scratch):
    rows = token_files.token_file_digests(docs, scratch + "/tokens", packing.read_vocabulary()).collect()
    start, expected = 0, []
    for i, ids in enumerate(encoded):
        expected.append((i, start, len(ids) + 1, crc([*ids, 2])))
        start += len(ids) + 1
    assert sorted(map(tuple, rows)) == expected


def test_token_file_gives_any_sequence(scratch):
    ids = np.arange(1000, dtype="<u2")
    with open(scratch + "/x.arrows", "wb") as sink:
        writer = token_files.TokenFileWriter(sink, ids.dtype, length=16, batch=4)
        writer.append(ids.tobytes())
        writer.close()
    file = token_files.open_token_file(scratch + "/x.arrows")
    for number in (62, 0, 17):
        found, mask = file.sequence(number)
        assert found[mask].tolist() == ids[number * 16:number * 16 + 16].tolist()


def test_packing_cuts_every_token_once(docs, encoded, spark):
    rows = packing.packed_pieces(docs.repartition(3), packing.read_vocabulary(), length=64).collect()
    fill = Counter()
    for i, ids in enumerate(encoded):
        ids, place = [*ids, 1], 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            assert r["start"] == place and r["ids_crc32"] == crc(ids[place:place + r["length"]])
            place += r["length"]
            fill[r["sequence_id"]] += r["length"]
        assert place == len(ids)
    assert all(fill[s] == 64 for s in range(len(fill) - 1))


def test_boundary_windows_are_joined(docs, encoded):
    ids = packing.encode_texts(docs.repartition(3), packing.read_vocabulary(), 1)
    rows = packing.sequences(packing.cut_windows(packing.stored(ids, "t"), 64), 64).collect()
    assert sum(len(r["ids"]) for r in rows) == 4 * sum(len(x) + 1 for x in encoded)
    assert len({r["sequence_id"] for r in rows}) == len(rows)


def test_corpus_ends_in_sequences_of_token_ids(docs, encoded, spark):
    rows = sorted(corpus_pipeline.pack_sequences(spark, docs.unionByName(docs).repartition(3), "").collect())
    assert [r["sequence_id"] for r in rows] == list(range(len(rows)))
    tokens = Counter()
    for r in rows:
        ids, place = np.frombuffer(r["ids"], dtype="<u4").tolist(), 0
        for p in r["pieces"]:
            assert p["offset"] == place
            place += p["length"]
            assert ids[p["offset"]:place] == [*encoded[p["doc_id"]], 1][p["start"]:p["start"] + p["length"]]
            tokens[p["doc_id"]] += p["length"]
        assert place == len(ids) and (len(ids) == packing.SEQUENCE_LENGTH or r is rows[-1])
    assert tokens == {i: 2 * len(ids) + 2 for i, ids in enumerate(encoded)}


def test_shards_keep_copies_together(docs):
    rows = sharding.assign_shards(docs.unionByName(docs), 3).collect()
    assert len(rows) == 2 * len(TEXTS)
    homes = {}
    for r in rows:
        assert homes.setdefault(TEXTS[r["doc_id"]] or "", r["shard"]) == r["shard"]
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_best_fit_fills_the_tightest_shard():
    assert sharding.best_fit_decreasing([(6, 1), (5, 1), (4, 1), (3, 1), (2, 1)], 10) == (
        [(6, 0, 1), (5, 1, 1), (4, 0, 1), (3, 1, 1), (2, 1, 1)], 2)
    loads, counts = Counter(), Counter(i * i % 97 + 1 for i in range(500))
    placed = Counter()
    for size, shard, groups in sharding.balanced_shards(sorted(counts.items(), reverse=True), 8):
        loads[shard] += size * groups
        placed[size] += groups
    assert max(loads.values()) - min(loads.values()) <= 60 and len(loads) == 8 and placed == counts


def test_counted_sizes_are_packed_like_single_groups():
    random = np.random.default_rng(3)
    for capacity in (40, 57, 100):
        sizes = sorted(random.integers(1, 40, 300).tolist(), reverse=True)
        free, expected = [], Counter()
        for size in sizes:
            tightest = min((room, shard) for shard, room in enumerate([*free, capacity]) if room >= size and (
                shard < len(free) or not any(r >= size for r in free)))[1]
            free[tightest:tightest + 1] = [(free[tightest] if tightest < len(free) else capacity) - size]
            expected[size, tightest] += 1
        placed, shards = sharding.best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), capacity)
        assert shards == len(free) and sum((Counter({(s, b): n}) for s, b, n in placed), Counter()) == expected


def test_shards_are_even_for_many_small_texts(spark):
    rows = [(i, "x" * (i % 50) + str(i // 3)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(table, 7).collect()
    loads = Counter()
    for r in found:
        assert r["size"] == len(rows[r["doc_id"]][1]) + 1
        assert r["text_crc32"] == zlib.crc32(rows[r["doc_id"]][1].encode())
        loads[r["shard"]] += r["size"]
    assert len(found) == 3000 and len(loads) == 7 and max(loads.values()) - min(loads.values()) <= 60


def test_mixing_meets_targets_and_repeats_evenly(docs):
    rows = mixing.words_taken(docs).collect()
    assert [r["size"] for r in sorted(rows)] == [len(words(t)) for t in TEXTS]
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.words_taken(docs).collect()))
    mixed = mixing.mix_documents(docs.select("doc_id", "text", "source"))
    taken = Counter()
    for r in mixed.collect():
        assert r["text"] in TEXTS[r["doc_id"]]
        taken[r["doc_id"]] += len(words(r["text"]))
    assert taken == Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_hits_every_number_once(size):
    assert sorted(mixing.permuted(np.arange(size), size, 5)) == list(range(size))


def test_archives_return_pages(spark, scratch):
    html = [None, "", "<p>é</p>", "<p>é</p>", "y" * 20_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = sorted(map(tuple, web_archive.archive_roundtrip(pages, scratch + "/warc").collect()))
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    owner = {0: 1, 2: 3}
    assert rows == [(i, len((h or "").encode()), digest(h), "revisit" if i in owner else "response", owner.get(i))
                    for i, h in enumerate(html)]


def test_missing_segment_leaves_no_block(spark):
    row = lambda number, total, block: ("o" if number == 1 else f"o{number}", "response", None, None, None,
                                        None if number == 1 else "o", number, total, bytearray(block))
    for parts, block in (([row(2, 4, b"cd"), row(1, None, b"ab")], b"abcd"), ([row(1, None, b"ab"), row(3, 6, b"ef")], None)):
        found = web_archive.reassembled(spark.createDataFrame(parts, web_archive.RECORDS)).first()["block"]
        assert (found and bytes(found)) == block


def test_search_finds_the_nearest(spark):
    vectors = np.random.default_rng(1).standard_normal((300, 16)).astype(np.float32)
    vectors[5:40] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), 5).collect()
    for query in range(0, 300, 20):
        scores = (vectors.astype(float) * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best


def test_equal_vectors_are_one_entry_with_its_smallest_ids(spark):
    rows = [(i, [0.0, 1.0] if i % 2 else [-0.0, 1.0]) for i in range(9)] + [(20, [1.0, 0.0]), (21, [1.0, 0.0, 2.0])]
    blocks = vector_search.index_blocks(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 3)
    entries = {tuple(ids) for block in blocks.collect() for ids in block["ids"]}
    assert entries == {(0, 1, 2), (20,), (21,)}
    assert not any(np.signbit(np.frombuffer(block["vectors"], np.float32)).any() for block in blocks.collect())
    # Blocks are built where the stored vectors lie.
    assert "Exchange" not in blocks._jdf.queryExecution().executedPlan().toString()


def test_a_block_search_compares_queries_in_groups():
    random = np.random.default_rng(3)
    vectors = random.standard_normal((500, 24)).astype(np.float32)
    vectors[100:140] = vectors[7]
    queries = random.standard_normal((vector_search.GROUP_QUERIES + 3, 24))
    queries[0] = 0
    parts = vector_search.encode_block(vectors).values()
    for size in (5, 500, 600):
        found = list(vector_search.search_block(queries, vectors.astype(float), *parts, size))
        assert len(found) == len(queries)
        for query, (rows, scores) in zip(queries, found):
            exact = (vectors.astype(float) * query).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:size]
            assert rows.tolist() == best.tolist() and (scores == exact[best]).all()


def test_common_words_need_no_count_of_every_rare_word(spark, monkeypatch):
    # Made-up texts: a large language with clear common words, one where many are held equally often, and a tiny one.
    texts = [("large", " ".join(f"c{k}" for k in range(12) if k < 10 or i % 3 == 0) + f" r{i} s{i}") for i in range(3000)]
    texts += [("even", " ".join(f"e{(i + k) % 400}" for k in range(40))) for i in range(2000)]
    texts += [("tiny", "b a a"), ("tiny", "c"), ("empty", " "), ("", "x y")]
    kept = {}

    def stored(rows, job):
        kept[job] = rows.collect()
        return spark.createDataFrame(kept[job], rows.schema)

    monkeypatch.setattr(quality_rules, "stored", stored)
    found = {r["language"]: r["common"] for r in quality_rules.common_words(spark.createDataFrame(texts, "language string, text string")).collect()}
    expected = {}
    for language in {language for language, _ in texts}:
        counts = Counter(word for other, text in texts if other == language for word in set(text.split()))
        if counts:
            expected[language] = sorted(sorted(counts, key=lambda word: (-counts[word], word))[:10])
    assert found == expected
    assert {r["language"] for r in kept["unsettled_languages"]} == {"even", "tiny", ""}


def test_mixed_excerpts_come_from_their_texts(spark):
    # Made-up texts, one of them long; the extra columns are named like the operator's own.
    texts = {1: " ".join(f"w{i}" for i in range(300_000)), 2: "only  a few\nwords ", 3: None}
    rows = [(i, text, source, i * 10, "r", 5) for i, text in texts.items() for source in ("a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long, shard string, size int")
    mixed = mixing.mix_documents(docs).collect()
    assert mixed and all(r["text"] in texts[r["doc_id"]] and r["row"] == r["doc_id"] * 10 and r["size"] == 5 for r in mixed)
    taken = mixing.words_taken(docs).agg({"taken": "sum"}).first()[0]
    assert sum(len(words(r["text"])) for r in mixed) == taken


def test_repeated_vectors_and_odd_tables(spark):
    rows = [(i, [float(i), 1.0, 2.0], "x") for i in range(30)]
    table = spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>, rank string")
    found = vector_search.nearest(table, table.where("vec_id = 20"), 5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 29), (2, 28), (3, 27), (4, 26), (5, 25)]
    assert vector_search.nearest(table.limit(0), table, 5).count() == 0
    assert vector_search.nearest(table, table.limit(0), 5).count() == 0


def test_model_scores_sum_and_grow_with_training(docs):
    rows = {r["doc_id"]: r for r in katz.text_scores(docs).collect()}
    assert [rows[i]["n_tokens"] for i in range(len(TEXTS))] == [len(words(t)) + 1 for t in TEXTS]
    assert all(r["score"] < 0 and np.isfinite(r["score"]) for r in rows.values())
    assert rows[7]["score"] > rows[7]["base_score"]


def test_quality_counts(docs):
    for r in quality_rules.judged(docs).where("kept or not kept").collect():
        found = words(TEXTS[r["doc_id"]])
        windows = Counter(zip(found, found[1:], found[2:]))
        covered = {j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(found), sum(map(len, found)), len(covered))


@pytest.mark.parametrize("lang", [None, "it"])
def test_broken_texts_are_dropped_without_a_word_list(spark, lang):
    # Both kinds of text are made up; the broken ones imitate damaged markup.
    clean = [" ".join(f"{a}{b}" for b in "aeiou" for a in ("cas", "lun", "tren", "mar", "sol", "ven", "port", "fior", "grand", "vill", end))
             + "." for end in ("b", "d", "f", "g", "l", "m")]
    broken = [" ".join(f"{w}&&&$$$" for w in text.split()) for text in clean[:2]]
    rows = [(i, text, lang) for i, text in enumerate(clean + broken)]
    found = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if r["kept"]} == set(range(len(clean)))


def test_misspelt_insults_score_high(docs):
    clean = [f"the {a} of {b} and it was {c}".encode() for a in ("day", "sea", "tree") for b in ("stone", "light") for c in ("good", "late", "warm")]
    toxic = [text + b" you blockhead" for text in clean]
    model = toxicity.train(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    assert model.score(b"what a blockheadd") > 0.7 > model.score(b"the light of day was good")
    assert toxicity.with_toxicity(docs, model, *docs.columns).where("score between 0 and 1").count() == len(TEXTS)


def test_codes_find_all_fingerprints_within_three_bits(spark):
    random = np.random.default_rng(2)
    marks = []
    for _ in range(150):
        mark = int(random.integers(-2**63, 2**63))
        flipped = mark
        for bit in random.choice(63, random.integers(1, 5), replace=False):
            flipped ^= 1 << int(bit)
        marks += [mark, flipped]
    found = simhash.linked_fingerprints(spark.createDataFrame([(m,) for m in set(marks)], "fingerprint long"))
    near = {tuple(sorted((a, b))) for a, b in zip(marks[::2], marks[1::2]) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == near


def test_fingerprint_bits_follow_the_majority():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e")]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"A b\tC d E") & (2**64 - 1) == bits
    assert simhash.fingerprint(None) == simhash.fingerprint(b" ") == 0


def test_one_row_of_each_group_stays(docs):
    kept = [r["doc_id"] for r in simhash.without_near_duplicates(docs.unionByName(docs).select("doc_id", "text")).collect()]
    assert len(kept) == len(set(kept)) and 3 in kept and 4 not in kept and 0 in kept and 1 not in kept


@pytest.mark.parametrize("operator", [
    lambda d, s: token_files.token_file_digests(d, s, packing.read_vocabulary()),
    lambda d, s: packing.packed_pieces(d, packing.read_vocabulary()), lambda d, s: mixing.words_taken(d),
    lambda d, s: mixing.mix_documents(d.select("doc_id", "text", "source")), lambda d, s: sharding.assign_shards(d),
    lambda d, s: katz.text_scores(d), lambda d, s: quality_rules.judged(d),
    lambda d, s: simhash.without_near_duplicates(d.select("doc_id", "text")),
])
def test_empty_tables_give_no_rows(docs, scratch, operator):
    assert operator(docs.limit(0), scratch).count() == 0
