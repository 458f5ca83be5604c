import math
import random

import pytest

from tabforge.functions import map_columns_of_type, round_half_even
from tabforge.operators.features import one_hot, one_hot_levels
from tabforge.operators.profile import box_stats, numeric_summary, separation_auc
from tabforge.operators.quantiles import approx_quantiles, exact_quantiles
from tabforge.operators.relational import first_n, keep_first, top_k


def _interp(values, q):
    s = sorted(values)
    pos = 1 + (len(s) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    return s[lo - 1] + (s[hi - 1] - s[lo - 1]) * (pos - lo)


def test_exact_quantiles_against_sorting(spark):
    rng = random.Random(7)
    # Made-up values: heavy ties, a long tail, nulls and NaN.
    vals = [rng.choice([1.0, 1.0, 1.0, 2.0]) for _ in range(300)] + [rng.lognormvariate(0, 3) for _ in range(300)]
    rows = [(v,) for v in vals] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "v double").repartition(5)
    got = exact_quantiles(df, ["v"], [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0], relative_error=0.01)
    for q, v in got["v"].items():
        assert math.isclose(v, _interp(vals, q), rel_tol=1e-12), q
    # Brackets of more than 20 values are narrowed by further sketches.
    assert exact_quantiles(df, ["v"], list(got["v"]), relative_error=0.05, max_ranked=20) == got
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, ["v"], [0.5])["v"][0.5] is None


def test_approx_quantiles_rank_error(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = approx_quantiles(df, ["v"], [0.25, 0.5, 0.75], relative_error=0.01)
    for q, v in got["v"].items():
        assert abs(v - q * 10000) <= 0.01 * 10000 + 1


def test_numeric_summary_moments_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (8.0, 5.0), (16.0, 5.0)], "a double, c double")
    r = {x.column_name: x for x in numeric_summary(df, ["a", "c"]).collect()}
    assert math.isclose(r["a"].skewness, 1.3253147098134048, rel_tol=1e-9)
    assert math.isclose(r["a"].kurtosis, 1.3037634408602123, rel_tol=1e-9)
    assert r["c"].skewness == 0.0 and r["c"].kurtosis == 0.0 and r["c"].std == 0.0


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "v double")
    r = box_stats(df, ["v"]).first()
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 8.0, 1)


def test_auc_matches_pair_count(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, 1]), float(rng.randint(0, 20))) for _ in range(400)] + [(1, None), (None, 3.0)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = separation_auc(df, ["s"], "y", negative_higher=True, buckets=4).first()
    assert got == separation_auc(df, ["s"], "y", negative_higher=True).first()
    neg = [s for y, s in rows if y == 0 and s is not None]
    pos = [s for y, s in rows if y == 1 and s is not None]
    wins = sum((n > p) + 0.5 * (n == p) for n in neg for p in pos)
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    assert math.isclose(got.auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_keep_first_top_k_and_type_mapping(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), (None, 2, "z"), (None, 1, "w"), ("b", 5, "v")],
                               "k string, o int, p string")
    got = {r.k: r.p for r in keep_first(df, ["k"], ["o"]).collect()}
    assert got == {"a": "y", None: "w", "b": "v"}
    assert [r.o for r in first_n(df, ["o", "p"], 2).collect()] == [1, 1]
    assert [r.o for r in top_k(df, "o", 2, ["p"]).collect()] == [5, 3]
    doubled = map_columns_of_type(df, ("IntegerType",), lambda c: c * 2)
    assert sorted(r.o for r in doubled.collect()) == [2, 2, 4, 6, 10]


def test_round_half_even_ties(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (1234.565,), (-0.125,)], "p double")
    got = [r.r for r in df.select(round_half_even("p", 2).alias("r")).collect()]
    # 1234.565 * 100 is 123456.49999999999 in double precision, so it rounds down.
    assert got == [0.12, 1.01, 2.68, 1234.56, -0.12]


def test_one_hot_drops_first_sorted_level(spark):
    from tabforge.operators.features import one_hot, one_hot_levels

    # Made-up categories with a space, a dot, a trailing space and a null.
    df = spark.createDataFrame([(1, "Higher ed."), (2, "Secondary school "), (3, None), (4, "Academic")],
                               "id int, edu string")
    levels = one_hot_levels(df, ["edu"])
    assert levels == {"edu": ["Academic", "Higher ed.", "Secondary school "]}
    out = one_hot(df, ["edu"], levels)
    assert out.columns == ["id", "edu_Higher ed.", "edu_Secondary school "]
    got = {r["id"]: (r["edu_Higher ed."], r["edu_Secondary school "]) for r in out.collect()}
    assert got == {1: (1, 0), 2: (0, 1), 3: (0, 0), 4: (0, 0)}


def test_target_encode_skips_null_labels(spark):
    from tabforge.operators.features import target_encode

    # Made-up rows: 'y' and 'Y' are different categories; a null label is skipped.
    df = spark.createDataFrame([("Y", 1), ("Y", 0), ("y", 2), ("y", None), (None, 1), ("N", None)],
                               "flag string, target int")
    got = sorted(((r.flag, r.target) for r in target_encode(df, ["flag"], "target").collect()
                  if r.flag is not None), key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert got == [(0.5, 0), (0.5, 1), (2.0, None), (2.0, 2)]
    assert target_encode(df, ["flag"], "target").where("flag IS NULL").count() == 2


def test_null_labels_keep_their_rows(spark):
    from tabforge.operators.split import stratified_folds, stratified_split

    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(50)], "id long, label int")
    assert stratified_split(rows, "label", ["id"]).count() == 50
    assert stratified_folds(rows, "label", ["id"]).where("label is null").groupBy("fold").count().count() == 5


def test_auc_of_a_score_without_values_is_null(spark):
    from tabforge.operators.profile import separation_auc

    rows = spark.createDataFrame([(0, 0.9, None), (1, 0.1, None), (1, 0.95, None)], "y int, a double, b double")
    got = {r["column_name"]: r["auc"] for r in separation_auc(rows, ["a", "b"], "y").collect()}
    assert got == {"a": 0.5, "b": None}


def test_one_hot_with_many_levels_is_sparse(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", None), (4, None, "x")], "id int, wide string, slim string")
    got = one_hot(df, ["wide", "slim"], one_hot_levels(df, ["wide", "slim"], max_levels=2)).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, {"a": 1}, 0), (2, {"b": 1}, 1), (3, {"c": 1}, 0), (4, {}, 0)]
