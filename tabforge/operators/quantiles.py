"""Exact and approximate quantiles that scale to very large columns.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, so a big column ends up in a single task. Here exact
quantiles are found by selection instead:

1. One aggregation counts the values of every column and takes approximate
   percentiles (a mergeable sketch, bounded memory) just below and just above
   each wanted quantile. Those two values bracket the wanted ranks.
2. A second aggregation counts the values below and inside each bracket. A
   bracket that still holds more than ``MAX_RANKED`` values is narrowed by a
   sketch of its own values; one that misses its ranks (the sketch's error bound
   is probabilistic) is taken again with more slack.
3. Only values inside the brackets are shuffled and ranked. A bracket of one
   value needs no ranking.

Positions follow linear interpolation at ``1 + (n - 1) q`` over the sorted
non-null values (the pandas and DuckDB ``quantile_cont`` definition).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import nan_to_null
from tabforge.session import run_dir

DEFAULT_RELATIVE_ERROR = 1e-4
MAX_RANKED = 1_000_000  # values of one bracket that a single task ranks


def _value(c: str):
    return nan_to_null(F.col(c).cast("double"))


def _positions(n: int, q: float, nearest: bool):
    if nearest:
        rank = max(1, math.ceil(n * Fraction(q).limit_denominator(1_000_000)))
        return rank, rank, rank
    pos = 1.0 + (n - 1) * q
    return pos, int(math.floor(pos)), int(math.ceil(pos))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    relative_error: float = DEFAULT_RELATIVE_ERROR,
                    max_ranked: int = MAX_RANKED, nearest: bool = False) -> dict[str, dict[float, float | None]]:
    """Exact linearly interpolated quantiles of each column, skipping nulls and NaN.

    With ``nearest`` a quantile is a value of the column instead: the one at position
    ``ceil(n q)`` in ascending order.
    Returns ``{column: {q: value}}``; a column without values gives None.
    """
    columns, probs = list(columns), list(probs)
    if not columns or not probs:
        return {c: {} for c in columns}
    slack = 3 * relative_error
    edges = [min(1.0, max(0.0, q + side)) for q in probs for side in (-slack, slack)]
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(_value(c)).alias(f"n{i}"),
                 F.percentile_approx(_value(c), edges, round(1 / relative_error)).alias(f"b{i}")]
    first = df.agg(*aggs).first()

    brackets = []
    for i, c in enumerate(columns):
        n = first[f"n{i}"]
        for j, q in enumerate(probs if n else []):
            pos, low, high = _positions(n, q, nearest)
            brackets.append({"col": c, "q": q, "pos": pos, "ranks": (low, high), "slack": slack, "lo": -math.inf,
                             "hi": math.inf, "below": 0, "inside": n, "narrow": False, "trial": first[f"b{i}"][2 * j:2 * j + 2]})
    _count_trials(df, brackets)
    while wide := [b for b in brackets if b["lo"] < b["hi"] and not b["narrow"] and b["inside"] > max_ranked or b["missed"]]:
        _sketch_trials(df, wide, relative_error)
        _count_trials(df, wide)
    _rank_values(df, brackets)

    out: dict[str, dict[float, float | None]] = {c: {q: None for q in probs} for c in columns}
    for b in brackets:
        low, high = b["values"]
        out[b["col"]][b["q"]] = low if low == high else low + (high - low) * (b["pos"] - b["ranks"][0])
    return out


def _inside(b: dict):
    return _value(b["col"]).between(b["lo"], b["hi"])


def _sketch_trials(df: DataFrame, brackets: list[dict], relative_error: float) -> None:
    """Propose a narrower bracket from a sketch of the values inside the present one."""
    aggs = []
    for i, b in enumerate(brackets):
        shares = [(r - b["below"]) / b["inside"] for r in b["ranks"]]
        edges = [max(0.0, shares[0] - b["slack"]), min(1.0, shares[1] + b["slack"])]
        aggs.append(F.percentile_approx(F.when(_inside(b), _value(b["col"])), edges, round(1 / relative_error)).alias(f"b{i}"))
    for b, trial in zip(brackets, df.agg(*aggs).first()):
        b["trial"] = trial


def _count_trials(df: DataFrame, brackets: list[dict]) -> None:
    """Accept each proposed bracket that holds its ranks and is narrower; give the others more slack."""
    if not brackets:
        return
    aggs = []
    for b in brackets:
        v, (lo, hi) = _value(b["col"]), b["trial"]
        aggs += [F.count_if(v < lo), F.count_if(v.between(lo, hi))]
    counts = df.agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)]).first()
    for i, b in enumerate(brackets):
        below, inside = counts[2 * i], counts[2 * i + 1]
        b["missed"] = not below < b["ranks"][0] <= b["ranks"][1] <= below + inside
        if not b["missed"]:
            # What a sketch can't halve is mostly copies of two values, which collapse before ranking.
            b.update(lo=b["trial"][0], hi=b["trial"][1], below=below, inside=inside, narrow=2 * inside > b["inside"])
        else:
            b["slack"] *= 4


def _rank_values(df: DataFrame, brackets: list[dict]) -> None:
    """Set ``values``, the values at both ranks of each bracket. Equal values collapse
    into one count before the shuffle; the running sum of the counts is the rank."""
    for b in brackets:
        b["values"] = (b["lo"], b["lo"])
    ranked = [b for b in brackets if b["lo"] < b["hi"]]
    if not ranked:
        return
    entries = [F.when(_inside(b), F.struct(F.lit(i).alias("t"), _value(b["col"]).alias("v"))) for i, b in enumerate(ranked)]
    counts = (df.select(F.explode(F.array_compact(F.array(*entries))).alias("e"))
                .groupBy("e.t", "e.v").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.withColumn("rank", F.sum("n").over(w))
    found = reached.agg(*[F.min(F.when((F.col("t") == i) & (F.col("rank") >= r - b["below"]), F.col("v"))).alias(f"v{i}_{side}")
                          for i, b in enumerate(ranked) for side, r in enumerate(b["ranks"])]).first()
    for i, b in enumerate(ranked):
        b["values"] = (found[2 * i], found[2 * i + 1])


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     relative_error: float = 0.001) -> dict[str, dict[float, float | None]]:
    """Approximate quantiles from Spark's mergeable quantile sketch: each result
    is a column value whose rank is within ``relative_error * n`` of the target.
    One pass, bounded memory per task."""
    columns = list(columns)
    acc = int(round(1 / relative_error))
    row = df.agg(*[F.percentile_approx(_value(c), list(probs), acc).alias(f"p{i}")
                   for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        vals = row[f"p{i}"]
        out[c] = {q: (None if vals is None else vals[j]) for j, q in enumerate(probs)}
    return out


def grouped_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Number of values and exact median of ``value`` per group: ``keys``, ``n``, ``median``.

    Keys and values must not be null; with an even number of values the median is the mean
    of the middle two. Equal values collapse into counts, and the values of a group are cut
    into narrow ranges. Only the range that holds the middle is ranked, so a group with a
    third of all rows takes no task for itself.
    """
    spark, keys = df.sparkSession, list(keys)
    # About a hundred ranges for each factor of e; the order of ranges is that of their values.
    span = F.floor(F.signum("value") * F.log1p(F.abs("value")) * 100)
    counted = run_dir(spark, "grouped-medians")
    df.groupBy(*keys, F.col(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("span", span).write.parquet(counted)
    counts = spark.read.parquet(counted)
    group = Window.partitionBy(*keys)
    spans = counts.groupBy(*keys, "span").agg(F.sum("n").alias("inside")) \
        .withColumn("before", F.sum("inside").over(group.orderBy("span")) - F.col("inside")).withColumn("total", F.sum("inside").over(group))
    low, high = F.expr("(total + 1) div 2"), F.expr("(total + 2) div 2")
    middle = spans.where((F.col("before") < high) & (F.col("before") + F.col("inside") >= low))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "span").orderBy("value"))
    return counts.join(middle, [*keys, "span"]).withColumn("reached", reached).groupBy(*keys).agg(
        F.first("total").alias("n"),
        ((F.min(F.when(F.col("reached") >= low, F.col("value"))) + F.min(F.when(F.col("reached") >= high, F.col("value")))) / 2).alias("median"))
