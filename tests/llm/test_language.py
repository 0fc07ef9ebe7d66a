import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import language

SCHEMA = "doc_id long, text string, lang string, found string"


def test_chances_of_the_next_symbol_sum_to_one():
    texts = [language.symbols(t) for t in ("the cat sat on the mat", "then that hat", "a cat")]
    models = language.Models.of({"en": language.learn(texts)}, [np.inf])
    seen = np.unique(np.concatenate(texts))
    for context in ("the c", "zzz", "th"):
        start = language.symbols(context)[:-1]
        base = models.cross_entropy(start)[0] * len(start)
        chances = [np.exp(base - models.cross_entropy(np.r_[start, c])[0] * (len(start) + 1)) for c in seen]
        unseen = np.exp(base - models.cross_entropy(np.r_[start, 9999])[0] * (len(start) + 1))
        assert sum(chances) + (language.ALPHABET - len(seen)) * unseen == pytest.approx(1, abs=1e-5)


def test_long_texts_are_scored_whole(monkeypatch):
    codes = language.symbols("one two three four five six " * 20)
    models = language.Models.of({"en": language.learn([codes[:90]])}, [np.inf])
    whole = models.cross_entropy(codes)
    monkeypatch.setattr(language, "CHUNK", 7)
    assert models.cross_entropy(codes) == pytest.approx(whole)


def test_held_out_accuracy(spark):
    got = language.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    right = got.join(labels.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right[0] > 0.97
    assert right[1] > 0.99


def test_odd_rows(spark):
    english, german = "the quick brown fox jumps over the lazy dog ", "der schnelle braune fuchs springt über den hund "
    rows = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de", "x") for i in range(20)]
    rows += [(20, None, "en", "x"), (21, "", None, "x"), (22, "12 + 3!", "en", "x"), (None, english, None, "x"),
             (24, "龍龍龍 Ωψ 龍龍龍", None, "x"), (1, english, "en", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    models = language.language_models(docs)
    judged = [models.judge(r[1]) for r in rows]
    assert [j[0] for j in judged[:4]] == ["de", "en", "de", "en"]
    assert [j[0] for j in judged[20:24]] == ["und", "und", "und", "en"]
    assert judged[24][2] is False
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 22


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert language.in_known_language(docs).collect() == []
    assert language.language_models(docs).judge("some text") == ("und", 0.0, False)
