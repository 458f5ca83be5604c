"""Periodic runs against a plain search over all stretches, on small texts made up for the tests."""

import hashlib
import random

import pytest

from tabforge.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by trying every start and period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n ", "a", "a " * 5, "a " * 6, "\ta\x0ba  a a a a\r\n", "a b " * 4, "a b " * 3 + "a", "é b " * 9,
                               "x " * 5000, "a b c d e f g " * 300, ("a a b " * 5 + "c ") * 6]
    for _ in range(300):
        words = rng.choices("ab" if rng.random() < 0.5 else "abcdef", k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = (rng.choices("abc", k=rng.randint(1, 9)) * 9)[: rng.randint(1, 60)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    return texts + texts[:20]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, t, "clash") for i, t in enumerate(made_up_texts())] + [(0, "a " * 6, None), (None, "b " * 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    return periodic_runs.find_runs(docs).cache()


def test_runs_equal_a_plain_search(found):
    got = {r["doc_id"]: r for r in found.where("doc_id > 0").collect()}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        if i:
            assert [tuple(r) for r in got[i]["runs"]] == runs, text
            dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert got[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)
            assert got[i]["n_words"] == len(words)


def test_summary_names_the_longest_run(spark, found):
    assert found.where("doc_id = 0").count() == 2 and found.where("doc_id is null").count() == 1
    texts = ["a a a a a a b c b c b c b c b c", "a a a a a a b b b b b b", "a b", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in periodic_runs.summarise(periodic_runs.find_runs(docs)).collect()}
    assert tuple(got[0])[1:6] == (2, 6, 10, 2, 5000)
    assert tuple(got[1])[1:6] == (2, 0, 6, 1, 6000)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[3]["runs_sha256"] == got[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_an_empty_table_has_no_runs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.summarise(periodic_runs.find_runs(docs)).count() == 0
