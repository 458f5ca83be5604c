"""Heart disease job, data side: clean the clinic exports with ordered clip
and fill rules, cut the malformed tail of each export, impute smoking from
scraped and fixed age-band rates, derive engineered features, and split rows
reproducibly for training and cross-validation.

The model side (tuning, selection, scoring) lives in ``heart_models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import band, clip
from tabforge.operators.profile import column_means, column_modes
from tabforge.operators.relational import join_small, value_periods
from tabforge.operators.split import random_split, stratified_folds, stratified_split
from tabforge.sources.files import read_table
from tabforge.sources.html_tables import label_rate_rows
from tabforge.sources.typed import heart_typed

KEYS = ["site", "line_no"]
LABEL = "target"
LAST_GOOD_LINE = 899
CLEAN_COLUMNS = ["site", "line_no", "age", "sex", "painloc", "painexer", "cp", "trestbps", "smoke", "fbs", "prop",
                 "nitr", "pro", "diuretic", "thaldur", "thalach", "exang", "oldpeak", "slope", "target"]
MODE_FILL = ["painloc", "painexer", "exang", "slope", "age", "sex", "cp", "target"]
FLAGS = ["fbs", "prop", "nitr", "pro", "diuretic"]
MEAN_FILL = ["thaldur", "thalach"]
SURVEY_URL = "https://health-survey.example.org/tobacco/smoking-by-age/latest"

# Age bands of the scraped survey table (labels use an en dash).
SCRAPED_BANDS = [(15, 17, "15–17"), (18, 24, "18–24"), (25, 34, "25–34"), (35, 44, "35–44"),
                 (45, 54, "45–54"), (55, 64, "55–64"), (65, 74, "65–74"), (75, None, "75 years and over")]
# Fixed smoking rates by age band, and the factor applied for men (sex 1).
LITERAL_RATES = [(18, 24, 0.048), (25, 44, 0.125), (45, 64, 0.151), (65, None, 0.087)]
MALE_FACTOR_NUMERATOR, MALE_FACTOR_DENOMINATOR = 0.132, 0.1


def typed_records(spark: SparkSession, base: str) -> DataFrame:
    return heart_typed(read_table(spark, base, "heart_records"))


def prepared(df: DataFrame) -> DataFrame:
    """The clips that precede a statistic: trestbps raised to at least 100 and
    oldpeak clipped to [0, 4]."""
    return df.withColumns({"trestbps": clip("trestbps", lower=100), "oldpeak": clip("oldpeak", 0.0, 4.0)})


def fit_fill_values(df: DataFrame) -> dict:
    """``{column: (statistic, value)}`` over every row, tails included."""
    pre = prepared(df)
    modes = column_modes(pre, MODE_FILL + ["trestbps"] + FLAGS, numeric=True)
    means = column_means(pre, ["oldpeak"] + MEAN_FILL)
    out = {c: ("mode", modes[c]) for c in MODE_FILL + ["trestbps"] + FLAGS}
    out.update({c: ("mean", means[c]) for c in ["oldpeak"] + MEAN_FILL})
    return out


def clean(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """Apply the ordered rules, then keep lines 1..899 of every export."""
    fills = fills or fit_fill_values(df)
    pre = prepared(df)
    new = {}
    for c, (_, v) in fills.items():
        col = F.col(c)
        filled = col if v is None else F.coalesce(col, F.lit(v).cast(pre.schema[c].dataType))
        new[c] = clip(filled, upper=1) if c in FLAGS else filled
    return pre.withColumns(new).where(F.col("line_no") <= LAST_GOOD_LINE).select(*CLEAN_COLUMNS)


def heart_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean(typed_records(spark, base))


def heart_fill_values(spark: SparkSession, base: str) -> DataFrame:
    fills = fit_fill_values(typed_records(spark, base))
    order = MODE_FILL + ["trestbps"] + FLAGS + ["oldpeak"] + MEAN_FILL
    rows = [(c, fills[c][0], None if fills[c][1] is None else float(fills[c][1])) for c in order]
    return spark.createDataFrame(rows, "column_name string, statistic string, fill_value double")


def clean_audit(df: DataFrame) -> DataFrame:
    """Per export and cleaned column: ``total`` rows that are kept, missing values that cleaning
    ``filled``, and present ones that it ``clipped``. A column without any value can't be filled."""
    columns = [c for c in CLEAN_COLUMNS if c not in (*KEYS, "smoke")]
    known = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    clipped = {"trestbps": F.col("trestbps") < 100, "oldpeak": ~F.col("oldpeak").between(0, 4), **{c: F.col(c) > 1 for c in FLAGS}}
    counts = df.where(F.col("line_no") <= LAST_GOOD_LINE).groupBy("site").agg(F.count(F.lit(1)).alias("total"), *[
        F.struct(F.lit(c).alias("column_name"), (F.count_if(F.col(c).isNull()) if known[c] else F.lit(0)).cast("long").alias("filled"),
                 F.count_if(clipped.get(c, F.lit(False))).alias("clipped")).alias(f"__{c}") for c in columns])
    return counts.select("site", "total", F.explode(F.array(*[f"__{c}" for c in columns])).alias("c")) \
        .select("site", "c.column_name", "total", "c.filled", "c.clipped")


def heart_clean_audit(spark: SparkSession, base: str) -> DataFrame:
    return clean_audit(typed_records(spark, base))


def with_features(cleaned: DataFrame) -> DataFrame:
    """Predicted maximum heart rate and blood pressure above normal."""
    return cleaned.withColumns({
        "max_HR": F.lit(206.9) - F.lit(0.67) * F.col("age"),
        "bp_diff_from_norm": F.col("trestbps") - F.lit(120)})


def heart_feature_sets(spark: SparkSession, base: str) -> DataFrame:
    return with_features(heart_clean(spark, base)).select(*KEYS, "max_HR", "bp_diff_from_norm")


def whole_years(age: str):
    """Age truncated toward zero; unlike a cast to int, it takes numbers of any size."""
    return F.when(F.col(age) < 0, F.ceil(age)).otherwise(F.floor(age))


def smoke_from_literal_rates(cleaned: DataFrame) -> DataFrame:
    """``smoke_source_2``: observed smoking, else the fixed rate of the age band
    times the sex factor (1 for women, 0.132/0.1 for men)."""
    a = whole_years("age")
    rate = None
    for lo, hi, r in LITERAL_RATES:
        cond = (a >= lo) if hi is None else a.between(lo, hi)
        rate = F.when(cond, F.lit(r)) if rate is None else rate.when(cond, F.lit(r))
    factor = (F.when(F.col("sex") == 0, F.lit(1.0))
               .when(F.col("sex") == 1, F.lit(MALE_FACTOR_NUMERATOR) / F.lit(MALE_FACTOR_DENOMINATOR)))
    return cleaned.withColumn("smoke_source_2", F.coalesce(F.col("smoke").cast("double"), rate * factor))


def heart_smoke_impute_literal(spark: SparkSession, base: str) -> DataFrame:
    return smoke_from_literal_rates(heart_clean(spark, base)).select(*KEYS, "age", "sex", "smoke", "smoke_source_2")


def rate_page_extract(spark: SparkSession, base: str) -> DataFrame:
    """(page, band, rate) rows from the second survey table of every page."""
    return label_rate_rows(read_table(spark, base, "rate_pages"))


def rate_history(pages: DataFrame) -> DataFrame:
    """How the published rate of each page address and age band changed: url, band, rate, valid_from, valid_to.

    Of pages fetched from one address at the same time the one with the largest id counts.
    Pages without a band neither end nor start a period of it."""
    fetched = pages.groupBy("url", "fetched_at").agg(F.max("page_id").alias("page_id"))
    # Only small columns are grouped; the pages themselves are read where they lie.
    rates = label_rate_rows(pages).join(fetched, "page_id")
    return value_periods(rates, ["url", "band"], "rate", "fetched_at")


def smoke_rate_history(spark: SparkSession, base: str) -> DataFrame:
    return rate_history(read_table(spark, base, "rate_pages"))


def survey_rates(pages: DataFrame, url: str = SURVEY_URL) -> DataFrame:
    """Band rates of the latest fetch of ``url`` (ties to the larger page id).
    The page is chosen from the small key columns first, so only its HTML is
    parsed."""
    latest = (pages.where(F.col("url") == url)
                   .agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).first()["m"])
    if latest is None:
        return pages.sparkSession.createDataFrame([], "band string, rate double")
    page = pages.where(F.col("page_id") == latest["page_id"])
    return label_rate_rows(page).select("band", "rate")


def smoke_from_scraped_rates(cleaned: DataFrame, rates: DataFrame) -> DataFrame:
    """``smoke_source_1``: observed smoking, else the scraped rate of the age
    band; no band, or a band missing from the page, gives null."""
    labelled = cleaned.withColumn("__band", band(whole_years("age"), SCRAPED_BANDS))
    r = rates.select(F.col("band").alias("__band"), F.col("rate").alias("__rate"))
    joined = join_small(labelled, r, "__band", "left")
    return (joined.withColumn("smoke_source_1", F.coalesce(F.col("smoke").cast("double"), F.col("__rate")))
                  .drop("__band", "__rate"))


def heart_smoke_impute_scraped(spark: SparkSession, base: str) -> DataFrame:
    rates = survey_rates(read_table(spark, base, "rate_pages"))
    return (smoke_from_scraped_rates(heart_clean(spark, base), rates)
            .select(*KEYS, "age", "smoke", "smoke_source_1"))


def heart_random_split(spark: SparkSession, base: str) -> DataFrame:
    return random_split(heart_clean(spark, base), KEYS, 0.1, seed=42).select(*KEYS, "split")


def heart_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return stratified_split(heart_clean(spark, base), LABEL, KEYS, 0.1, seed=42).select(*KEYS, LABEL, "split")


def heart_stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    return stratified_folds(heart_clean(spark, base), LABEL, KEYS, 5, seed=42).select(*KEYS, LABEL, "fold")


# Reference SQL (DuckDB, tables registered as views under their names).
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SQL_AGE = (f"CASE WHEN regexp_matches(regexp_replace(age, '^\\s+|\\s+$', '', 'g'), '{_DECIMAL}') "
            f"THEN TRY_CAST(regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
_SQL_PREPARED = (f"SELECT * REPLACE ({_SQL_AGE} AS age, "
                 f"CASE WHEN trestbps < 100 THEN 100 ELSE trestbps END AS trestbps, "
                 f"CASE WHEN oldpeak < 0 THEN 0.0 WHEN oldpeak > 4 THEN 4.0 ELSE oldpeak END AS oldpeak) "
                 f"FROM heart_records")


def _sql_mode(c: str) -> str:
    return (f"(SELECT {c} FROM p WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)")


FILL_VALUES_SQL = (f"WITH p AS ({_SQL_PREPARED}) " + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'mode' AS statistic, CAST({_sql_mode(c)} AS DOUBLE) AS fill_value"
     for c in MODE_FILL + ["trestbps"] + FLAGS]
    + [f"SELECT '{c}' AS column_name, 'mean' AS statistic, (SELECT avg({c}) FROM p) AS fill_value"
       for c in ["oldpeak"] + MEAN_FILL]))


def _sql_clean_col(c: str) -> str:
    if c in MODE_FILL + ["trestbps"]:
        return f"coalesce({c}, {_sql_mode(c)}) AS {c}"
    if c in FLAGS:
        return f"CASE WHEN coalesce({c}, {_sql_mode(c)}) > 1 THEN 1 ELSE coalesce({c}, {_sql_mode(c)}) END AS {c}"
    if c in ["oldpeak"] + MEAN_FILL:
        return f"coalesce({c}, (SELECT avg({c}) FROM p)) AS {c}"
    return c


CLEAN_SQL = (f"WITH p AS ({_SQL_PREPARED}) SELECT {', '.join(_sql_clean_col(c) for c in CLEAN_COLUMNS)} "
             f"FROM p WHERE line_no <= {LAST_GOOD_LINE}")
FEATURE_SETS_SQL = (f"SELECT site, line_no, 206.9 - 0.67 * age AS max_HR, trestbps - 120 AS bp_diff_from_norm "
                    f"FROM ({CLEAN_SQL})")
SMOKE_LITERAL_SQL = (
    "SELECT site, line_no, age, sex, smoke, coalesce(CAST(smoke AS DOUBLE), "
    "CASE WHEN trunc(age) BETWEEN 18 AND 24 THEN 0.048 WHEN trunc(age) BETWEEN 25 AND 44 THEN 0.125 "
    "WHEN trunc(age) BETWEEN 45 AND 64 THEN 0.151 WHEN trunc(age) >= 65 THEN 0.087 END "
    "* CASE WHEN sex = 0 THEN 1.0 WHEN sex = 1 THEN 0.132 / 0.1 END) AS smoke_source_2 "
    f"FROM ({CLEAN_SQL})")
