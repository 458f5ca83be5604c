"""Feature engineering: pairwise products, target (mean-label) encoding,
one-hot columns, and linear derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.operators.relational import sized_broadcast

MAX_ONE_HOT_LEVELS = 1000


def pair_products(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``a_x_b`` = a * b as a 64-bit integer for every pair with a not
    after b in ``columns`` (squares included); null when a factor is null.
    One projection, so the plan stays a single codegen stage."""
    columns = list(columns)
    new = {}
    for i, a in enumerate(columns):
        for b in columns[i:]:
            new[f"{a}_x_{b}"] = F.col(a).cast("long") * F.col(b).cast("long")
    return df.withColumns(new)


def target_means(df: DataFrame, category: str, label: str) -> DataFrame:
    """Mean label per exact category value (null labels skipped)."""
    return (df.where(F.col(category).isNotNull())
              .groupBy(category).agg(F.avg(F.col(label).cast("double")).alias("__mean")))


def target_encode(df: DataFrame, columns: Sequence[str], label: str, fit_on: DataFrame | None = None,
                  max_levels: int = 1_000_000) -> DataFrame:
    """Replace each category by the unsmoothed mean label of its rows in
    ``fit_on`` (default ``df``); a null or unseen category gives null.

    The per-category means are a small table for a low-cardinality column, so
    they are broadcast after a size check; a category column is typically
    skewed, and a shuffle join would send a whole category to one task."""
    fit_on = fit_on if fit_on is not None else df
    out = df
    for c in columns:
        out = replace_by_means(out, c, target_means(fit_on, c, label).withColumnRenamed(c, "__cat"), max_levels)
    return out


def replace_by_means(df: DataFrame, column: str, means: DataFrame, max_levels: int = 1_000_000) -> DataFrame:
    """Replace each category of ``column`` by its ``__mean`` in ``means`` (__cat, __mean); one that is not there gives null."""
    means, _ = sized_broadcast(means, max_levels)
    return (df.join(means, df[column].eqNullSafe(means["__cat"]) & df[column].isNotNull(), "left")
              .withColumn(column, F.col("__mean")).drop("__cat", "__mean"))


def one_hot_levels(df: DataFrame, columns: Sequence[str], max_levels: int = MAX_ONE_HOT_LEVELS) -> dict:
    """Sorted distinct non-null levels of each column; None for a column of more than ``max_levels``."""
    entries = [F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in columns]
    levels = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                .where(F.col("v").isNotNull()).distinct())
    counts = {r["k"]: r["n"] for r in levels.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    narrow = [c for c in columns if counts.get(c, 0) <= max_levels]
    found = levels.where(F.col("k").isin(narrow)).collect()
    return {c: sorted(r["v"] for r in found if r["k"] == c) if c in narrow else None for c in columns}


def one_hot(df: DataFrame, columns: Sequence[str], levels: dict | None = None, drop_first: bool = True,
            keep_source: bool = False) -> DataFrame:
    """Named 0/1 columns ``col_level`` per level of each column, dropping the
    first sorted level when ``drop_first``; a null gives all zeros.

    A column with too many levels for a column each (None in ``levels``) becomes one
    sparse column ``col_levels`` instead: a map from the row's level to 1, empty for a null."""
    levels = levels or one_hot_levels(df, columns)
    new = {}
    for c in columns:
        text = F.col(c).cast("string")
        if levels[c] is None:
            new[f"{c}_levels"] = F.map_from_arrays(F.array_compact(F.array(text)), F.when(text.isNull(), F.array().cast("array<int>"))
                                                   .otherwise(F.array(F.lit(1))))
            continue
        for v in levels[c][1:] if drop_first else levels[c]:
            new[f"{c}_{v}"] = F.coalesce((text == F.lit(v)).cast("int"), F.lit(0))
    out = df.withColumns(new)
    return out if keep_source else out.drop(*columns)
