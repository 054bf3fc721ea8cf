"""Language identification on held-out documents and on odd rows, whose texts are made up for the tests."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import language_id
from refinery.tables import read_table


def test_codewords_are_far_apart():
    for languages, bits, apart in ((2, 1, 1), (4, 7, 4), (6, 31, 16), (30, 50, 12)):
        code = language_id.codewords(languages)
        between = (code[:, None] != code[None]).sum(axis=2) + 99 * np.eye(languages)
        assert code.shape == (languages, bits) and between.min() >= apart
        assert (abs(code.sum(axis=0)) < languages).all()


def test_wrong_bits_are_corrected():
    code = language_id.codewords(5)
    model = language_id.LanguageModel(list("abcde"), code, np.zeros(0), np.full(code.shape, 1 / code.shape[1]))
    answers = code.copy()
    answers[:, :3] *= -1
    nearest, score = model.decide(answers)
    assert nearest.tolist() == [0, 1, 2, 3, 4] and (score > 0.5).all()


def test_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("lang is not null and text is not null")
    found = language_id.identify_documents(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    rows = found.select((F.col("lang") == F.col("lang_pred")).cast("int").alias("right")).collect()
    assert len(rows) > 200 and sum(row["right"] for row in rows) >= 0.98 * len(rows)


@pytest.fixture(scope="module")
def model():
    english = ["the cat sat on the mat and the dog", "this is the house that they built", "where have all the others gone"]
    german = ["der hund und die katze sitzen auf der matte", "das ist das haus", "wohin sind die anderen gegangen"]
    return language_id.train(english * 5 + german * 5, ["en"] * 15 + ["de"] * 15)


def test_odd_rows_and_clashing_columns(spark, model):
    texts = [None, "", " 12 ½ _!", "the other cat", "the other cat", "THE OTHER CAT", "der andere hund", "the dog " * 200_000]
    rows = [(i, text, "x", 0.5) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score double")
    found = language_id.with_language(docs, model, "doc_id", "lang_pred", "score").orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in found] == ["und", "und", "und", "en", "en", "en", "de", "en"]
    assert all(0 <= row["score"] <= 1 for row in found) and found[0]["score"] == 0 and found[0]["ambiguous"]
    assert language_id.with_language(docs.limit(0), model, "doc_id").count() == 0


def test_few_languages():
    assert language_id.train([], []).predict(["any text"]) == (["und"], [0.0])
    assert language_id.train(["un texte"], ["fr"]).predict(["any text", None]) == (["fr", "und"], [1.0, 0.0])
