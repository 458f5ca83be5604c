"""Language identification on held-out documents and on small texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tabforge.llm import language_id, queries


def test_held_out_documents_are_identified(spark, sf001):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_triples_equal_a_plain_version():
    texts = ["", None, "Été 2024 à l'eau", "a", "--", "漢字 x", "ab"]
    triples, begin = language_id.letter_triples(pa.array(texts))
    plain = [" ", " ", " été à l eau ", " a ", " ", " 漢字 x ", " ab "]
    for k, text in enumerate(plain):
        want = [ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in zip(text, text[1:], text[2:])]
        assert triples[begin[k]: begin[k + 1]].tolist() == want, text


def test_filters_miss_nothing_and_chance_is_taken_off():
    rng = np.random.default_rng(1)
    sets = {f"l{k:02}": rng.integers(0, 1 << 60, 500 + 10 * k).astype(np.uint64) for k in range(70)}
    filters = language_id.LanguageFilters(sets)
    for k, name in enumerate(filters.languages):
        assert (filters.lookup(sets[name])[k // 64] >> np.uint64(k % 64) & np.uint64(1)).all()
    strange = rng.integers(0, 1 << 60, 100_000).astype(np.uint64)
    shares = filters.shares(strange, np.array([0, len(strange)]))[0]
    assert shares.max() < 0.003 < filters.by_chance.max()


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    words = {"aa": ["kalo", "mira", "tes"], "bb": ["ongu", "wex", "rith"], None: ["zzz"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang, "clash") for i, lang in enumerate([*words] * 40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_odd_texts(spark, labelled):
    filters = language_id.learn(labelled)
    assert filters.languages == ["aa", "bb"]
    texts = [None, "", "12 -- 7", "mira tes!", "WEX", "漢", "mira " * 200_000]
    docs = spark.createDataFrame([*enumerate(texts), (1, "wex")], "doc_id long, text string")
    got = sorted((r["doc_id"], r["lang_pred"]) for r in language_id.identify(spark, docs, filters).collect())
    assert got == [(0, "und"), (1, "bb"), (1, "und"), (2, "und"), (3, "aa"), (4, "bb"), (5, "aa"), (6, "aa")]


def test_without_known_languages_all_is_undetermined(spark, labelled):
    filters = language_id.learn(labelled.where("lang is null"))
    assert filters is None
    assert {tuple(r)[1:] for r in language_id.identify(spark, labelled, filters).collect()} == {("und", 0.0)}
    assert language_id.identify(spark, labelled.limit(0), filters).count() == 0
