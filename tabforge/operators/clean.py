"""Cleaning: fill missing values from learned statistics and cap outliers.

Each operator has a fit step that learns a handful of numbers per column
(Spark aggregations; the results are one value per column) and an apply step
that is a single projection with those numbers as literals. Fitting on one
frame and applying to another (training rows only, say) is the same call with
``fit_on``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import clip
from tabforge.operators.profile import column_means, column_modes, iqr_fences
from tabforge.operators.quantiles import approx_quantiles, exact_quantiles


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def fill_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace null (and NaN) by the given value per column; a None value
    leaves the column as it is. Observed values are never changed. A numeric
    fill into an integer column keeps its fraction by widening to double."""
    new = {}
    for c, v in values.items():
        if v is None:
            continue
        target = df.schema[c].dataType
        if isinstance(target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) and isinstance(v, float) \
                and not float(v).is_integer():
            target = T.DoubleType()
        new[c] = F.when(_missing(df, c), F.lit(v)).otherwise(F.col(c)).cast(target)
    return df.withColumns(new) if new else df


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict:
    qs = exact_quantiles(df, columns, [0.5])
    return {c: qs[c][0.5] for c in columns}


def fit_modes(df: DataFrame, columns: Sequence[str], numeric: bool = False) -> dict:
    return column_modes(df, columns, numeric=numeric)


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict:
    return column_means(df, columns)


def impute(df: DataFrame, columns: Sequence[str], strategy: str, fit_on: DataFrame | None = None,
           constant=None) -> DataFrame:
    """Fill missing values with the column 'mean', 'median', 'mode' or a
    'constant', learned from ``fit_on`` (default ``df``)."""
    fit_on = fit_on if fit_on is not None else df
    columns = list(columns)
    if strategy == "mean":
        values = fit_means(fit_on, columns)
    elif strategy == "median":
        values = fit_medians(fit_on, columns)
    elif strategy == "mode":
        numeric = all(not isinstance(fit_on.schema[c].dataType, T.StringType) for c in columns)
        values = fit_modes(fit_on, columns, numeric=numeric)
        values = {c: (None if v is None else _like(fit_on, c, v)) for c, v in values.items()}
    elif strategy == "constant":
        values = {c: constant for c in columns}
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return fill_values(df, values)


def _like(df: DataFrame, c: str, v):
    """A learned mode converted back to the column's own type."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(v)
    return v


def fit_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5, approximate: bool = False,
               relative_error: float = 0.001) -> dict:
    """``{column: (lower, upper)}`` at ``k`` IQR beyond the quartiles, from
    exact (interpolated) or approximate quartiles."""
    columns = list(columns)
    if approximate:
        qs = approx_quantiles(df, columns, [0.25, 0.75], relative_error)
    else:
        qs = exact_quantiles(df, columns, [0.25, 0.75])
    return iqr_fences(qs, columns, k)


def cap(df: DataFrame, fences: Mapping[str, tuple]) -> DataFrame:
    """Clip each column to its fences as a double; null stays null."""
    new = {}
    for c, (lo, hi) in fences.items():
        v = F.col(c).cast("double")
        new[c] = v if lo is None else clip(v, float(lo), float(hi))
    return df.withColumns(new)


def outlier_rows(df: DataFrame, id_col: str, fences: Mapping[str, tuple]) -> DataFrame:
    """``id, column_name, value, lower, upper`` for each value strictly outside
    its column's fences (one output row per row and column)."""
    entries = []
    for c, (lo, hi) in fences.items():
        if lo is None:
            continue
        v = F.col(c).cast("double")
        entries.append(F.when((v < F.lit(lo)) | (v > F.lit(hi)), F.struct(
            F.lit(c).alias("column_name"), v.alias("value"),
            F.lit(float(lo)).alias("lower"), F.lit(float(hi)).alias("upper"))))
    if not entries:
        return df.sparkSession.createDataFrame(
            [], f"{id_col} bigint, column_name string, value double, lower double, upper double")
    return (df.select(F.col(id_col), F.explode(F.array(*entries)).alias("e"))
              .where(F.col("e").isNotNull()).select(id_col, "e.*"))
