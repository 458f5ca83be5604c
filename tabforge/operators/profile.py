"""Profiling: missing counts, modes, value counts, numeric summaries, box-plot
and scatter-density tables, and per-score ROC AUC.

Every report is a DataFrame produced by Spark aggregations. Statistics that
other steps reuse (modes, quantiles) come back as small dictionaries, one entry
per column, so later steps can apply them as literals without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import nan_to_null
from tabforge.operators.quantiles import exact_quantiles
from tabforge.session import run_dir


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_floating(df, c) else col.isNull()


def _unpivot_row(agg_row_df: DataFrame, structs: list) -> DataFrame:
    return agg_row_df.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``missing`` (null, or NaN for
    floating columns) and ``rows``, the total row count. One scan."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    return _unpivot_row(one, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("long").alias("missing"),
                 F.col("__rows").cast("long").alias("rows"))
        for i, c in enumerate(columns)])


def missing_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns that miss any value, with the count and the percentage of rows."""
    mc = missing_counts(df, columns)
    return (mc.where(F.col("missing") > 0)
              .select("column_name", "missing",
                      (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("percentage")))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, count`` for every non-null value of each column,
    values compared as exact text. A group-by with map-side combining, so a
    hot value collapses before the shuffle."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
               for c in columns]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()


def _pick_modes(counts: DataFrame) -> DataFrame:
    """Most frequent value per column, ties to the smallest value. ``min`` of a
    (-count, value) struct is a partial aggregate: one small row per column."""
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value")))
    return counts.groupBy("column_name").agg(best.alias("m")).select(
        "column_name", F.col("m.value").alias("value"), (-F.col("m.neg")).alias("count"))


def column_modes(df: DataFrame, columns: Sequence[str], numeric: bool = False) -> dict:
    """Mode of each column (nulls and NaN ignored; ties to the smallest value,
    numerically when ``numeric`` else by code point). A column without values
    maps to None."""
    columns = list(columns)
    if not columns:
        return {}
    if numeric:
        entries = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value"))
                   for c in columns]
        long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    else:
        counts = value_counts(df, columns)
    got = {r["column_name"]: r["value"] for r in _pick_modes(counts).collect()}
    return {c: got.get(c) for c in columns}


def category_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value counts of each column with ``is_mode`` marking the single most
    frequent value (ties to the smallest by code point)."""
    counts = value_counts(df, columns)
    modes = _pick_modes(counts).select("column_name", F.col("value").alias("mode_value"))
    # One row per profiled column: bounded by the schema, so broadcasting is safe.
    return (counts.join(F.broadcast(modes), "column_name")
                  .select("column_name", "value", F.col("count").cast("long").alias("count"),
                          (F.col("value") == F.col("mode_value")).alias("is_mode")))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict:
    """Mean of the non-null, non-NaN values of each column (None if none)."""
    columns = list(columns)
    if not columns:
        return {}
    row = df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"a{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: row[f"a{i}"] for i, c in enumerate(columns)}


def numeric_summary(df: DataFrame, columns: Sequence[str], moments: bool = True,
                    quantiles: dict | None = None) -> DataFrame:
    """count, mean, std (n-1), min, q1, median, q3, max per column and, with
    ``moments``, bias-corrected skewness and excess kurtosis (the pandas
    definitions). Exact quantiles; one aggregation pass for the rest."""
    columns = list(columns)
    qs = quantiles or exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    structs = []
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
        if moments:
            aggs += [F.skewness(v).alias(f"g1_{i}"), F.kurtosis(v).alias(f"g2_{i}")]
    one = df.agg(*aggs)
    for i, c in enumerate(columns):
        n = F.col(f"n{i}").cast("double")
        fields = [F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("count"),
                  F.col(f"mean{i}").alias("mean"),
                  F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("std"),
                  F.col(f"min{i}").alias("min"),
                  F.lit(qs[c][0.25]).cast("double").alias("q1"),
                  F.lit(qs[c][0.5]).cast("double").alias("median"),
                  F.lit(qs[c][0.75]).cast("double").alias("q3"),
                  F.col(f"max{i}").alias("max")]
        if moments:
            constant = F.col(f"min{i}") == F.col(f"max{i}")
            g1, g2 = F.col(f"g1_{i}"), F.col(f"g2_{i}")
            skew = (F.when(F.col(f"n{i}") < 3, F.lit(None))
                     .when(constant, F.lit(0.0))
                     .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
            kurt = (F.when(F.col(f"n{i}") < 4, F.lit(None))
                     .when(constant, F.lit(0.0))
                     .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))
            fields += [skew.cast("double").alias("skewness"), kurt.cast("double").alias("kurtosis")]
        structs.append(F.struct(*fields))
    return _unpivot_row(one, structs)


def iqr_fences(quantiles: dict, columns: Sequence[str], k: float = 1.5) -> dict:
    """``{column: (lower, upper)}`` from q1 and q3: ``q1 - k*IQR``, ``q3 + k*IQR``."""
    out = {}
    for c in columns:
        q1, q3 = quantiles[c][0.25], quantiles[c][0.75]
        out[c] = (None, None) if q1 is None else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numbers behind a box plot: quartiles, fences at 1.5 IQR, whiskers (the
    furthest values inside the fences) and the count of values outside."""
    columns = list(columns)
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    fences = iqr_fences(qs, columns)
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        lo, hi = fences[c]
        if lo is None:
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}"),
                     F.lit(0).cast("long").alias(f"out{i}")]
        else:
            aggs += [F.min(F.when(v >= F.lit(lo), v)).alias(f"lw{i}"),
                     F.max(F.when(v <= F.lit(hi), v)).alias(f"uw{i}"),
                     F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"out{i}")]
    one = df.agg(*aggs)
    for i, c in enumerate(columns):
        lo, hi = fences[c]
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(qs[c][0.25]).cast("double").alias("q1"),
            F.lit(qs[c][0.5]).cast("double").alias("median"),
            F.lit(qs[c][0.75]).cast("double").alias("q3"),
            F.lit(lo).cast("double").alias("lower_fence"),
            F.lit(hi).cast("double").alias("upper_fence"),
            F.col(f"lw{i}").cast("double").alias("lower_whisker"),
            F.col(f"uw{i}").cast("double").alias("upper_whisker"),
            F.coalesce(F.col(f"out{i}"), F.lit(0)).cast("long").alias("outliers")))
    return _unpivot_row(one, structs)


def density_grid(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 50) -> DataFrame:
    """Counts of rows on a ``bins`` x ``bins`` grid for each (x, y) column pair,
    skipping rows where x or y is null. Bin edges span each column's min and
    max over the kept rows of that pair; the maximum falls in the last bin."""
    pairs = list(pairs)
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xv, yv = nan_to_null(F.col(x).cast("double")), nan_to_null(F.col(y).cast("double"))
        both = xv.isNotNull() & yv.isNotNull()
        aggs += [F.min(F.when(both, xv)).alias(f"xl{i}"), F.max(F.when(both, xv)).alias(f"xh{i}"),
                 F.min(F.when(both, yv)).alias(f"yl{i}"), F.max(F.when(both, yv)).alias(f"yh{i}")]
    rng = df.agg(*aggs).first()

    def bin_of(v, lo, hi):
        if lo is None:
            return F.lit(None).cast("int")
        if hi == lo:
            return F.lit(0)
        raw = F.floor(F.lit(float(bins)) * (v - F.lit(lo)) / F.lit(hi - lo)).cast("int")
        return F.when(raw >= bins, F.lit(bins - 1)).otherwise(raw)

    entries = []
    for i, (x, y) in enumerate(pairs):
        xv, yv = nan_to_null(F.col(x).cast("double")), nan_to_null(F.col(y).cast("double"))
        both = xv.isNotNull() & yv.isNotNull()
        entries.append(F.when(both, F.struct(
            F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
            bin_of(xv, rng[f"xl{i}"], rng[f"xh{i}"]).alias("x_bin"),
            bin_of(yv, rng[f"yl{i}"], rng[f"yh{i}"]).alias("y_bin"))))
    cells = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    return cells.groupBy("x_column", "y_column", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))


def separation_auc(df: DataFrame, score_columns: Sequence[str], label: str,
                   negative_higher: bool = True, buckets: int | None = None,
                   values_per_bucket: int = 1_000_000) -> DataFrame:
    """Tie-aware ROC AUC of each score column against a 0/1 label.

    With ``negative_higher`` the AUC is the share of (label 0, label 1) pairs in
    which the label-0 row scores higher, ties counting one half. Scores are
    range-bucketed at approximate quantiles (a JVM binary search per value),
    with about ``values_per_bucket`` rows per bucket unless ``buckets`` is
    given. Pairs across buckets are counted from a small table of bucket
    totals, pairs inside a bucket by a running sum over that bucket only.
    """
    from pyspark.ml.feature import Bucketizer

    score_columns = list(score_columns)
    lab = F.col(label)
    kept = df.where(lab.isin(0, 1)).select(
        lab.alias("__y"), *[nan_to_null(F.col(c).cast("double")).alias(f"__s{i}") for i, c in enumerate(score_columns)])
    if buckets is None:
        buckets = int(min(10_000, max(64, kept.count() // values_per_bucket)))
    probs = [i / buckets for i in range(1, buckets)]
    cols = [f"__s{i}" for i in range(len(score_columns))]
    edges = kept.approxQuantile(cols, probs, 1.0 / (4 * buckets)) if probs else [[] for _ in cols]
    # A column without values has no edges; one bucket boundary is needed all the same.
    splits = [[-float("inf")] + (sorted(set(e)) or [0.0]) + [float("inf")] for e in edges]
    bucketed_rows = Bucketizer(splitsArray=splits, inputCols=cols, outputCols=[f"__b{i}" for i in range(len(cols))],
                               handleInvalid="keep").transform(kept)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__s{i}").alias("s"), F.col(f"__b{i}").alias("b"))
               for i, c in enumerate(score_columns)]
    long = (bucketed_rows.select("__y", F.explode(F.array(*entries)).alias("e"))
                         .select("e.column_name", "e.s", "e.b", F.col("__y").alias("y"))
                         .where(F.col("s").isNotNull()))
    # "hi" rows are the class that should score higher.
    hi_class = 0 if negative_higher else 1
    bucketed = long.groupBy("column_name", "b", "s").agg(
        F.count_if(F.col("y") == hi_class).alias("h"), F.count_if(F.col("y") != hi_class).alias("l"))
    wb = Window.partitionBy("column_name", "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("l_below", F.coalesce(F.sum("l").over(wb), F.lit(0)))
    per_bucket = within.groupBy("column_name", "b").agg(
        F.sum("h").alias("h"), F.sum("l").alias("l"),
        F.sum(F.col("h").cast("double") * (F.col("l_below") + F.col("l") * 0.5)).alias("inside"))
    wc = Window.partitionBy("column_name").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    totals = (per_bucket.withColumn("l_before", F.coalesce(F.sum("l").over(wc), F.lit(0)))
                        .groupBy("column_name")
                        .agg(F.sum("h").alias("h"), F.sum("l").alias("l"),
                             F.sum(F.col("inside") + F.col("h").cast("double") * F.col("l_before")).alias("wins")))
    pos_col, neg_col = ("l", "h") if negative_higher else ("h", "l")
    out = totals.select(
        "column_name",
        F.col(pos_col).cast("long").alias("positives"),
        F.col(neg_col).cast("long").alias("negatives"),
        F.when((F.col("h") > 0) & (F.col("l") > 0), F.col("wins") / (F.col("h").cast("double") * F.col("l")))
         .cast("double").alias("auc"))
    present = df.sparkSession.createDataFrame([(c,) for c in score_columns], "column_name string")
    return (present.join(out, "column_name", "left")
                   .select("column_name", F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                           F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"), "auc"))


def information_values(df: DataFrame, columns: Sequence[str], label: str, bins: int = 10) -> DataFrame:
    """How well each column alone separates label 0 from label 1: column_name, groups, information_value.

    A text column has a group for each value. A numeric one is cut at its exact quantiles, and
    equal values stay together. Missing values form a group of their own, so a column that is
    telling by its gaps scores for them. Each group's share of label 0 and of label 1 is
    smoothed by half a row. Rows with another label are left out.
    """
    spark, columns = df.sparkSession, list(columns)
    rows = df.where(F.col(label).isin(0, 1))
    numeric = [c for c, t in rows.select(*columns).dtypes if t != "string"]
    cuts = exact_quantiles(rows, numeric, [j / bins for j in range(1, bins)], nearest=True)

    def group(c: str) -> Column:
        if c not in cuts:
            return F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(0).alias("bin"))
        value = nan_to_null(F.col(c).cast("double"))
        below = sum(((F.lit(cut) < value).cast("int") for cut in cuts[c].values() if cut is not None), F.lit(0))
        return F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"),
                        F.when(value.isNotNull(), below).alias("bin"))

    counted = run_dir(spark, "information-values")
    rows.select(F.col(label).alias("__y"), F.explode(F.array(*[group(c) for c in columns])).alias("g")) \
        .groupBy("g.column_name", "g.value", "g.bin") \
        .agg(F.count_if(F.col("__y") == 0).alias("zeros"), F.count_if(F.col("__y") == 1).alias("ones")).write.parquet(counted)
    counts = spark.read.parquet(counted)
    # One row for each column, so this side of the join is always small.
    totals = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("groups"), F.sum("zeros").alias("all_zeros"), F.sum("ones").alias("all_ones"))

    def share(part: str) -> Column:
        return (F.col(part) + 0.5) / (F.col(f"all_{part}") + 0.5 * F.col("groups"))

    parts = counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "groups", ((share("zeros") - share("ones")) * F.log(share("zeros") / share("ones"))).alias("part"))
    found = parts.groupBy("column_name").agg(F.first("groups").alias("groups"), F.sum("part").alias("information_value"))
    return spark.createDataFrame([(c,) for c in columns], "column_name string").join(F.broadcast(found), "column_name", "left") \
        .na.fill({"groups": 0, "information_value": 0.0})
