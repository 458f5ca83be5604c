"""Credit application job: load the raw export into a table, then clean it
(absolute day counts, mode/median/constant imputation, IQR capping, target
encoding), profile it (missing values, label domain, numeric and categorical
profiles, box-plot and scatter-density tables, score separation) and load
the final table.

Each ``credit_*`` function takes the session and the folder that holds the
tables and returns one report or table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.clean import cap, fill_values, fit_fences, fit_medians, fit_modes, outlier_rows
from tabforge.operators.features import one_hot, target_encode
from tabforge.operators.profile import (box_stats, category_profile, density_grid, information_values, missing_counts,
                                        missing_report, numeric_summary, separation_auc)
from tabforge.operators.quantiles import approx_quantiles
from tabforge.session import run_dir
from tabforge.sources.files import append_table, create_table_like, read_table, save_table
from tabforge.sources.typed import absolute

TABLE = "credit_applications"
ID = "SK_ID_CURR"
LABEL = "TARGET"
DAY_COLUMNS = ["DAYS_EMPLOYED", "DAYS_BIRTH"]
MODE_FILL = ["HOUSETYPE_MODE"]
MEDIAN_FILL = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "TOTALAREA_MODE"]
ZERO_FILL = ["AMT_REQ_CREDIT_BUREAU_YEAR"]
CAPPED = ["CNT_CHILDREN", "CNT_FAM_MEMBERS", "AMT_INCOME_TOTAL", "AMT_CREDIT", "TOTALAREA_MODE",
          "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_EMPLOYED", "DAYS_BIRTH",
          "AMT_REQ_CREDIT_BUREAU_YEAR"]
ENCODED = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
NOMINAL = ["NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_HOUSING_TYPE", "NAME_FAMILY_STATUS", "HOUSETYPE_MODE"]
CATEGORICAL = ["TARGET", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE", "HOUSETYPE_MODE",
               "NAME_EDUCATION_TYPE", "NAME_HOUSING_TYPE", "NAME_FAMILY_STATUS"]
SCORES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
DENSITY_PAIRS = [("EXT_SOURCE_2", "EXT_SOURCE_3"), ("AMT_INCOME_TOTAL", "AMT_CREDIT"),
                 ("DAYS_BIRTH", "AMT_CREDIT"), ("DAYS_EMPLOYED", "DAYS_BIRTH")]


def raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE)


def fit_fills(df: DataFrame) -> dict:
    """What ``imputed`` fills in: the mode of the housing type, medians of the scores
    and the total area, and zero for missing bureau requests."""
    return {**fit_modes(df, MODE_FILL), **fit_medians(df, MEDIAN_FILL), **{c: 0.0 for c in ZERO_FILL}}


def imputed(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """Absolute day counts, then missing values filled by ``fills`` (learnt from ``df`` if not given)."""
    return fill_values(absolute(df, DAY_COLUMNS), fit_fills(df) if fills is None else fills)


def capped(df: DataFrame) -> DataFrame:
    """Each capped column clipped to its own IQR fences, as double."""
    return cap(df, fit_fences(df, CAPPED))


def cleaned(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """The full cleaning chain, target encoding last."""
    return target_encode(capped(imputed(df, fills)), ENCODED, LABEL)


def clean_load(df: DataFrame, out_dir: str, table: str = "final_data_table") -> DataFrame:
    """Clean and replace ``table``; the missing counts before and after
    imputation and 5 read-back rows are written beside it as reports."""
    fills = fit_fills(df)
    before_after(df, fills).write.mode("overwrite").parquet(f"{out_dir}/reports/missing_before_after")
    loaded = save_table(cleaned(df, fills), table, f"{out_dir}/{table}")
    loaded.limit(5).write.mode("overwrite").parquet(f"{out_dir}/reports/read_back")
    return loaded


def raw_load(df: DataFrame, out_dir: str, table: str = "initial_data_table") -> DataFrame:
    """Create ``table`` from the input's schema (replacing it), append every
    row, and return the table as read back."""
    create_table_like(df, table, f"{out_dir}/{table}")
    loaded = append_table(df, table)
    loaded.limit(5).write.mode("overwrite").parquet(f"{out_dir}/reports/read_back")
    return loaded


def before_after(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """Missing counts of every column before and after imputation."""
    before = missing_counts(df).select("column_name", F.col("missing").alias("missing_before"))
    after = missing_counts(imputed(df, fills)).select("column_name", F.col("missing").alias("missing_after"))
    # One row per column on each side: a tiny join.
    return before.join(F.broadcast(after), "column_name").select("column_name", "missing_before", "missing_after")


def credit_raw_load(spark: SparkSession, base: str) -> DataFrame:
    return raw_load(raw(spark, base), run_dir(spark, "credit_raw_load"))


def credit_clean_load(spark: SparkSession, base: str) -> DataFrame:
    return clean_load(raw(spark, base), run_dir(spark, "credit_clean_load"))


def credit_missing_report(spark: SparkSession, base: str) -> DataFrame:
    return missing_report(raw(spark, base))


def credit_missing_before_after(spark: SparkSession, base: str) -> DataFrame:
    return before_after(raw(spark, base))


def credit_target_domain_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose label is missing or outside {0, 1}."""
    df = raw(spark, base)
    bad = ~F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False))
    return df.agg(F.count(F.lit(1)).cast("long").alias("total_rows"), F.count_if(bad).cast("long").alias("bad_target"))


def credit_numeric_profile(spark: SparkSession, base: str) -> DataFrame:
    return numeric_summary(capped(imputed(raw(spark, base))), CAPPED, moments=True)


def credit_category_profile(spark: SparkSession, base: str) -> DataFrame:
    df = raw(spark, base)
    return category_profile(fill_values(df, fit_modes(df, MODE_FILL)), CATEGORICAL)


def credit_category_target_rates(spark: SparkSession, base: str) -> DataFrame:
    """Row count and mean label of every category of the encoded columns, house type filled with its mode."""
    df = raw(spark, base)
    df = fill_values(df, fit_modes(df, ["HOUSETYPE_MODE"]))
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in [*ENCODED, *NOMINAL]]
    return (df.select(LABEL, F.explode(F.array(*pairs)).alias("p")).where("p.category is not null")
              .groupBy("p.column_name", "p.category")
              .agg(F.count(F.lit(1)).alias("total"), F.avg(LABEL).alias("mean_target")))


def credit_outlier_rows(spark: SparkSession, base: str) -> DataFrame:
    df = imputed(raw(spark, base))
    return outlier_rows(df, ID, fit_fences(df, CAPPED))


def credit_outlier_cap(spark: SparkSession, base: str) -> DataFrame:
    df = absolute(raw(spark, base), DAY_COLUMNS)
    return cap(df, fit_fences(df, CAPPED)).select(ID, *CAPPED)


def credit_median_impute(spark: SparkSession, base: str) -> DataFrame:
    df = raw(spark, base)
    return fill_values(df, fit_medians(df, MEDIAN_FILL)).select(ID, *MEDIAN_FILL)


def credit_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return box_stats(capped(imputed(raw(spark, base))), CAPPED)


def credit_density_grid(spark: SparkSession, base: str) -> DataFrame:
    return density_grid(capped(imputed(raw(spark, base))), DENSITY_PAIRS, bins=50)


def credit_target_encode(spark: SparkSession, base: str) -> DataFrame:
    return target_encode(raw(spark, base), ENCODED, LABEL).select(ID, *ENCODED)


def credit_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Id plus named 0/1 columns for the nominal columns (first sorted level
    dropped), after the housing type's mode fill."""
    df = raw(spark, base)
    df = fill_values(df, fit_modes(df, MODE_FILL))
    return one_hot(df.select(ID, *NOMINAL), NOMINAL)


def credit_score_auc(spark: SparkSession, base: str) -> DataFrame:
    return separation_auc(raw(spark, base), SCORES, LABEL, negative_higher=True)


def credit_predictor_strength(spark: SparkSession, base: str) -> DataFrame:
    """Information value of every column of the raw export for the label, gaps included, to choose a model's predictors."""
    applications = raw(spark, base)
    return information_values(applications, [c for c in applications.columns if c not in (ID, LABEL)], LABEL)


def credit_approx_quantiles(spark: SparkSession, base: str, relative_error: float = 1e-4) -> DataFrame:
    """Approximate quartiles (rank error within ``relative_error * n``) and
    exact counts, for columns too large for exact quantiles."""
    df = absolute(raw(spark, base), DAY_COLUMNS)
    qs = approx_quantiles(df, CAPPED, [0.25, 0.5, 0.75], relative_error)
    counts = df.agg(*[F.count(c).alias(c) for c in CAPPED])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("count"),
                 F.lit(qs[c][0.25]).cast("double").alias("q1"), F.lit(qs[c][0.5]).cast("double").alias("median"),
                 F.lit(qs[c][0.75]).cast("double").alias("q3")) for c in CAPPED])).alias("e")).select("e.*")


def credit_approx_outlier_cap(spark: SparkSession, base: str) -> DataFrame:
    df = absolute(raw(spark, base), DAY_COLUMNS)
    return cap(df, fit_fences(df, CAPPED, approximate=True, relative_error=1e-3)).select(ID, *CAPPED)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the credit queries return; tests compare each query with it.
# Each statistic is computed once in a CTE and joined as a one-row table.
RAW_COLUMNS = ["SK_ID_CURR", "TARGET", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN",
               "AMT_INCOME_TOTAL", "AMT_CREDIT", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
               "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "DAYS_BIRTH", "DAYS_EMPLOYED", "CNT_FAM_MEMBERS",
               "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "TOTALAREA_MODE", "HOUSETYPE_MODE",
               "AMT_REQ_CREDIT_BUREAU_YEAR"]
_FLOATING = {"AMT_INCOME_TOTAL", "AMT_CREDIT", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "TOTALAREA_MODE",
             "AMT_REQ_CREDIT_BUREAU_YEAR"}


def _sql_cols(replace: dict, prefix: str = "") -> str:
    return ", ".join(f"{replace[c]} AS {c}" if c in replace else f"{prefix}{c}" for c in RAW_COLUMNS)


def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATING else f"{c} IS NULL"


_CTE_ABS = f"a AS (SELECT {_sql_cols({c: f'abs({c})' for c in DAY_COLUMNS})} FROM credit_applications)"
_CTE_FILL = ("s1 AS (SELECT (SELECT HOUSETYPE_MODE FROM a WHERE HOUSETYPE_MODE IS NOT NULL GROUP BY HOUSETYPE_MODE "
             "ORDER BY count(*) DESC, HOUSETYPE_MODE LIMIT 1) AS f_HOUSETYPE_MODE, "
             + ", ".join(f"quantile_cont({c}, 0.5) AS f_{c}" for c in MEDIAN_FILL) + " FROM a)")
_CTE_IMPUTED = ("i AS (SELECT " + _sql_cols({
    "HOUSETYPE_MODE": "coalesce(a.HOUSETYPE_MODE, s1.f_HOUSETYPE_MODE)",
    **{c: f"coalesce(a.{c}, s1.f_{c})" for c in MEDIAN_FILL},
    "AMT_REQ_CREDIT_BUREAU_YEAR": "coalesce(a.AMT_REQ_CREDIT_BUREAU_YEAR, 0.0)"}, "a.") + " FROM a, s1)")


def _cte_fences(name: str, src: str) -> str:
    parts = []
    for c in CAPPED:
        q1, q3 = f"quantile_cont({c}, 0.25)", f"quantile_cont({c}, 0.75)"
        parts.append(f"{q1} - 1.5 * ({q3} - {q1}) AS lo_{c}, {q3} + 1.5 * ({q3} - {q1}) AS hi_{c}")
    return f"{name} AS (SELECT {', '.join(parts)} FROM {src})"


def _cte_capped(name: str, src: str, fences: str) -> str:
    rep = {c: (f"CAST(CASE WHEN {src}.{c} < {fences}.lo_{c} THEN {fences}.lo_{c} WHEN {src}.{c} > {fences}.hi_{c} "
               f"THEN {fences}.hi_{c} ELSE {src}.{c} END AS DOUBLE)") for c in CAPPED}
    return f"{name} AS (SELECT {_sql_cols(rep, src + '.')} FROM {src}, {fences})"


_CTE_CAPPED = ", ".join([_CTE_ABS, _CTE_FILL, _CTE_IMPUTED, _cte_fences("s2", "i"), _cte_capped("c", "i", "s2")])


def _sql_encoded(src: str) -> str:
    joins = " ".join(
        f"LEFT JOIN (SELECT {c} AS k, avg(TARGET) AS m FROM {src} WHERE {c} IS NOT NULL GROUP BY {c}) e_{c} "
        f"ON t.{c} = e_{c}.k" for c in ENCODED)
    cols = ", ".join(f"e_{c}.m AS {c}" if c in ENCODED else f"t.{c}" for c in RAW_COLUMNS)
    return f"SELECT {cols} FROM {src} t {joins}"


CLEAN_LOAD_SQL = f"WITH {_CTE_CAPPED} {_sql_encoded('c')}"
RAW_LOAD_SQL = "SELECT * FROM credit_applications"
MISSING_REPORT_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_sql_missing(c)}) AS BIGINT) AS missing, "
        f"100.0 * count(*) FILTER (WHERE {_sql_missing(c)}) / count(*) AS percentage FROM credit_applications"
        for c in RAW_COLUMNS) + ") WHERE missing > 0")
MISSING_BEFORE_AFTER_SQL = (
    f"WITH {_CTE_ABS}, {_CTE_FILL}, {_CTE_IMPUTED}, "
    "b AS (SELECT " + ", ".join(f"count(*) FILTER (WHERE {_sql_missing(c)}) AS {c}" for c in RAW_COLUMNS)
    + " FROM credit_applications), "
    "f AS (SELECT " + ", ".join(f"count(*) FILTER (WHERE {_sql_missing(c)}) AS {c}" for c in RAW_COLUMNS)
    + " FROM i) " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(b.{c} AS BIGINT) AS missing_before, "
        f"CAST(f.{c} AS BIGINT) AS missing_after FROM b, f" for c in RAW_COLUMNS))
TARGET_DOMAIN_CHECK_SQL = ("SELECT CAST(count(*) AS BIGINT) AS total_rows, "
                           "CAST(count(*) FILTER (WHERE TARGET IS NULL OR TARGET NOT IN (0, 1)) AS BIGINT) AS bad_target "
                           "FROM credit_applications")
NUMERIC_PROFILE_SQL = f"WITH {_CTE_CAPPED} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max, "
    f"CASE WHEN count({c}) < 3 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 ELSE skewness({c}) END AS skewness, "
    f"CASE WHEN count({c}) < 4 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 ELSE kurtosis({c}) END AS kurtosis "
    f"FROM c" for c in CAPPED)
CATEGORY_PROFILE_SQL = (
    f"WITH {_CTE_ABS}, {_CTE_FILL}, "
    "f AS (SELECT * REPLACE (coalesce(HOUSETYPE_MODE, (SELECT f_HOUSETYPE_MODE FROM s1)) AS HOUSETYPE_MODE) "
    "FROM credit_applications), v AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count "
        f"FROM f WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL) + ") "
    "SELECT column_name, value, count, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) = 1 "
    "AS is_mode FROM v")
CATEGORY_TARGET_RATES_SQL = (
    f"WITH {_CTE_ABS}, {_CTE_FILL}, "
    "f AS (SELECT * REPLACE (coalesce(HOUSETYPE_MODE, (SELECT f_HOUSETYPE_MODE FROM s1)) AS HOUSETYPE_MODE) "
    "FROM credit_applications) " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS category, CAST(count(*) AS BIGINT) AS total, avg(TARGET) AS mean_target "
        f"FROM f WHERE {c} IS NOT NULL GROUP BY {c}" for c in [*ENCODED, *NOMINAL]))
OUTLIER_ROWS_SQL = (f"WITH {_CTE_ABS}, {_CTE_FILL}, {_CTE_IMPUTED}, {_cte_fences('s2', 'i')} " + " UNION ALL ".join(
    f"SELECT SK_ID_CURR, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, lo_{c} AS lower, hi_{c} AS upper "
    f"FROM i, s2 WHERE {c} < lo_{c} OR {c} > hi_{c}" for c in CAPPED))
OUTLIER_CAP_SQL = (f"WITH {_CTE_ABS}, {_cte_fences('s2', 'a')}, {_cte_capped('c', 'a', 's2')} "
                   f"SELECT SK_ID_CURR, {', '.join(CAPPED)} FROM c")
MEDIAN_IMPUTE_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS f_{c}" for c in MEDIAN_FILL)
    + " FROM credit_applications) SELECT SK_ID_CURR, "
    + ", ".join(f"coalesce({c}, f_{c}) AS {c}" for c in MEDIAN_FILL) + " FROM credit_applications, m")
BOX_STATS_SQL = f"WITH {_CTE_CAPPED} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, q1, median, q3, lf AS lower_fence, uf AS upper_fence, "
    f"(SELECT min({c}) FROM c WHERE {c} >= lf) AS lower_whisker, "
    f"(SELECT max({c}) FROM c WHERE {c} <= uf) AS upper_whisker, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM c WHERE {c} < lf OR {c} > uf) AS outliers "
    f"FROM (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM "
    f"(SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3 "
    f"FROM c))" for c in CAPPED)
DENSITY_GRID_SQL = f"WITH {_CTE_CAPPED} " + " UNION ALL ".join(
    f"SELECT '{x}' AS x_column, '{y}' AS y_column, "
    f"CAST(CASE WHEN xh = xl THEN 0 ELSE least(49, floor(50 * ({x} - xl) / (xh - xl))) END AS INTEGER) AS x_bin, "
    f"CAST(CASE WHEN yh = yl THEN 0 ELSE least(49, floor(50 * ({y} - yl) / (yh - yl))) END AS INTEGER) AS y_bin, "
    f"CAST(count(*) AS BIGINT) AS count FROM c, "
    f"(SELECT min({x}) AS xl, max({x}) AS xh, min({y}) AS yl, max({y}) AS yh FROM c "
    f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL) "
    f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY ALL" for x, y in DENSITY_PAIRS)
TARGET_ENCODE_SQL = (f"SELECT SK_ID_CURR, {', '.join(ENCODED)} FROM "
                     f"(WITH r AS (SELECT * FROM credit_applications) {_sql_encoded('r')})")
SCORE_AUC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives, "
    f"CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(n * (p_below + 0.5 * p)) / (sum(p) * sum(n)) END AS auc "
    f"FROM (SELECT s, p, n, coalesce(sum(p) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) "
    f"AS p_below FROM (SELECT {c} AS s, count(*) FILTER (WHERE TARGET = 1) AS p, count(*) FILTER (WHERE TARGET = 0) AS n "
    f"FROM credit_applications WHERE TARGET IN (0, 1) AND {c} IS NOT NULL GROUP BY {c}))" for c in SCORES)


def _sql_groups(c: str) -> str:
    """Label and group of every row for column ``c``: its value if it is text, else how many decile cuts lie below it."""
    known = f"SELECT {c} AS v FROM labelled WHERE NOT ({_sql_missing(c)})"
    if c in CATEGORICAL:
        return f"SELECT '{c}' AS column_name, TARGET AS y, {c} AS g FROM labelled"
    return (f"SELECT '{c}' AS column_name, TARGET AS y, CASE WHEN NOT ({_sql_missing(c)}) THEN CAST((SELECT count(*) FROM ("
            f"SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS r, count(*) OVER () AS n FROM ({known})) s, range(1, 10) cut(j) "
            f"WHERE r = (j * n + 9) // 10) cuts WHERE cuts.v < labelled.{c}) AS VARCHAR) END AS g FROM labelled")


PREDICTOR_STRENGTH_SQL = (
    "WITH labelled AS (SELECT * FROM credit_applications WHERE TARGET IN (0, 1)), "
    "grouped AS (SELECT column_name, g, count(*) FILTER (WHERE y = 0) AS zeros, count(*) FILTER (WHERE y = 1) AS ones FROM ("
    + " UNION ALL ".join(_sql_groups(c) for c in RAW_COLUMNS if c not in (ID, LABEL)) + ") GROUP BY column_name, g), "
    "shares AS (SELECT column_name, (zeros + 0.5) / (sum(zeros) OVER w + 0.5 * count(*) OVER w) AS p, "
    "(ones + 0.5) / (sum(ones) OVER w + 0.5 * count(*) OVER w) AS q FROM grouped WINDOW w AS (PARTITION BY column_name)) "
    "SELECT column_name, count(*) AS groups, sum((p - q) * ln(p / q)) AS information_value FROM shares GROUP BY column_name")
