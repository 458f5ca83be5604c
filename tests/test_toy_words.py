import glob
import math
import os

import duckdb
import numpy as np
import pytest

from tabforge.plans import words
from tests.compare import rows_match


def test_word_count_matches_reference_sql(spark, sf001):
    ok, msg = rows_match(words.word_count_min3(spark, sf001), sf001, words.WORD_COUNT_MIN3_SQL)
    assert ok, msg


def test_word_count_keeps_empty_tokens_and_case(spark):
    lines = spark.createDataFrame([("",), ("a  b",), (" A a\tb ",), ("a",), ("",)], "value string")
    got = {r.word: r["count"] for r in words.word_counts(lines, 1).collect()}
    assert got == {"": 5, "a": 2, "b": 1, "A": 1, "a\tb": 1}
    assert {r.word for r in words.word_counts(lines, 2).collect()} == {"", "a"}


def test_file_keywords_match_reference_sql(spark, sf001):
    ok, msg = rows_match(words.text_file_keywords(spark, sf001), sf001, words.FILE_KEYWORDS_SQL)
    assert ok, msg


def test_keywords_ignore_case_and_surrounding_punctuation(spark):
    lines = [("a", '"Tree," tree  (well-known) --'), ("a", "the Été"), ("b", "THE the ²x."), ("c", "the"), ("d", "The tree"), ("d", "")]
    got = words.keywords(spark.createDataFrame(lines, "file_name string, value string"), 2).collect()
    one, two = round(math.log(4), 6), round(2 * math.log(2), 6)
    assert sorted(map(tuple, got)) == [("a", 1, "tree", 2, two), ("a", 2, "well-known", 1, one), ("b", 1, "²x", 1, one), ("d", 1, "tree", 1, round(math.log(2), 6))]


def _toy_matrix(base):
    rows = duckdb.connect().execute(
        f"SELECT feature1, label FROM '{os.path.join(base, 'toy_samples.parquet')}'").fetchall()
    present = [r[0] for r in rows if r[0] is not None]
    m = sum(present) / len(present)
    f1 = np.array([r[0] if r[0] is not None else m for r in rows], float)
    y = np.array([1.0 if r[1] == 1 else -1.0 for r in rows])
    return np.column_stack([np.ones(len(rows)), f1, 0.5 * f1]), y
