"""Census job: typed read of the headerless extract, missing-value report,
complete rows, pairwise products of the integer columns, a bias check of
capital gain by marital status, and a full join with the marital-status
reference table, saved as CSV.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.features import pair_products
from tabforge.operators.profile import missing_counts, numeric_summary
from tabforge.operators.relational import full_join_small
from tabforge.session import run_dir
from tabforge.sources.files import read_csv, read_table, write_csv, write_parquet
from tabforge.sources.typed import (CENSUS_COLUMNS, CENSUS_FIELDS, CENSUS_INT_COLUMNS, CENSUS_RAW_SCHEMA,
                                    census_typed, complete_rows)

STATS_TABLE = "marital_status_stats"


def typed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed census rows from the raw text table."""
    return census_typed(read_table(spark, base, "census_records"))


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed census rows from all headerless CSV files in ``folder``, with the declared schema.

    A field that is empty after trimming is null."""
    typed = census_typed(read_csv(spark, folder, schema=CENSUS_RAW_SCHEMA, header=False, glob="*.csv"))
    return typed.select(*[(F.nullif(F.col(c), F.lit("")) if t == "string" else F.col(c)).alias(c) for c, t in CENSUS_FIELDS])


def census_typed_read(spark: SparkSession, base: str) -> DataFrame:
    return typed_rows(spark, base)


def census_missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the typed rows, with the total row count."""
    return missing_counts(typed_rows(spark, base), CENSUS_COLUMNS)


def census_complete_rows(spark: SparkSession, base: str) -> DataFrame:
    return complete_rows(typed_rows(spark, base))


def census_pair_products(spark: SparkSession, base: str) -> DataFrame:
    return pair_products(typed_rows(spark, base), CENSUS_INT_COLUMNS)


def capital_gain_by_marital(complete: DataFrame) -> DataFrame:
    """Mean capital gain per marital status (partial aggregation per status)."""
    return complete.groupBy("marital_status").agg(F.avg("capital_gain").alias("average_capital_gain"))


def census_capital_gain_by_marital(spark: SparkSession, base: str) -> DataFrame:
    return capital_gain_by_marital(complete_rows(typed_rows(spark, base)))


def high_income():
    return F.col("income").isin(">50K", ">50K.")


def census_income_share_by_education(spark: SparkSession, base: str) -> DataFrame:
    """Share of incomes above 50K per education level over complete rows."""
    return complete_rows(typed_rows(spark, base)).groupBy("education").agg(
        F.count(F.lit(1)).alias("total"), F.avg(high_income().cast("double")).alias("income_share"))


def like_for_like_income(complete: DataFrame, attributes: Sequence[str] = ("sex", "race", "marital_status"),
                         peers: Sequence[str] = ("education", "occupation")) -> DataFrame:
    """High incomes of each group of people against what their schooling and work let expect.

    Per value of each attribute: its ``total`` rows, those ``above`` 50K, the number ``expected``
    if all had the rate of their peers, and the ``ratio`` of the two. A ratio far from 1 is a
    difference that education and occupation don't explain. Rows are counted once by attributes
    and peers together; all else works on these few counts.
    """
    cells = complete.groupBy(*peers, *attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if(high_income()).alias("high"))
    same = Window.partitionBy(*peers)
    rated = cells.withColumn("rate", F.sum("high").over(same) / F.sum("n").over(same))
    value = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
    return rated.select(value.alias("v"), "n", "high", "rate").groupBy("v.attribute", "v.value").agg(
        F.sum("n").alias("total"), F.sum("high").alias("above"), F.sum(F.col("n") * F.col("rate")).alias("expected")) \
        .withColumn("ratio", F.try_divide("above", "expected"))


def census_like_for_like_income(spark: SparkSession, base: str) -> DataFrame:
    return like_for_like_income(complete_rows(typed_rows(spark, base)))


def census_divorced_rows(spark: SparkSession, base: str) -> DataFrame:
    return complete_rows(typed_rows(spark, base)).where(F.col("marital_status") == "Divorced")


def marital_join(census: DataFrame, stats: DataFrame) -> DataFrame:
    """Full outer join on marital status, keeping both key columns. The
    reference table is small, so it is broadcast into a left join and its
    unmatched rows appended; the census rows are never shuffled by status."""
    return full_join_small(census, stats, "marital_status", "marital_status_statistics")


def census_marital_join(spark: SparkSession, base: str) -> DataFrame:
    return marital_join(typed_rows(spark, base), read_table(spark, base, STATS_TABLE))


def age_summary(typed: DataFrame, lo: int = 30, hi: int = 50) -> DataFrame:
    """Summary statistics of the integer columns for ages in ``[lo, hi]``."""
    kept = typed.where(F.col("age").between(lo, hi))
    return numeric_summary(kept, CENSUS_INT_COLUMNS, moments=False)


def census_age_30_50_summary(spark: SparkSession, base: str) -> DataFrame:
    return age_summary(typed_rows(spark, base))


def enrich(typed: DataFrame, stats: DataFrame, out_dir: str) -> DataFrame:
    """The census job. Writes the missing-value report (before rows are
    dropped) and the capital-gain report as Parquet under ``out_dir/reports``,
    and the enriched rows as CSV with a header under ``out_dir/enriched``.
    The enriched rows are computed once: staged as Parquet, written as CSV
    from the staged copy, and returned as read back from it."""
    spark = typed.sparkSession
    write_parquet(missing_counts(typed, CENSUS_COLUMNS), f"{out_dir}/reports/missing_counts")
    complete = complete_rows(typed)
    write_parquet(capital_gain_by_marital(complete), f"{out_dir}/reports/capital_gain_by_marital")
    write_parquet(marital_join(pair_products(complete, CENSUS_INT_COLUMNS), stats), f"{out_dir}/staged")
    result = spark.read.parquet(f"{out_dir}/staged")
    write_csv(result, f"{out_dir}/enriched", mode="overwrite")
    return result


def census_enrich(spark: SparkSession, base: str) -> DataFrame:
    return enrich(typed_rows(spark, base), read_table(spark, base, STATS_TABLE),
                  run_dir(spark, "census_enrich"))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the census queries return; tests compare each query with it.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _sql_field(c: str, t: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    if t == "int":
        return (f"CASE WHEN regexp_matches({s}, '{_DECIMAL}') "
                f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS INTEGER) END AS {c}")
    return f"{s} AS {c}"


def _sql_products() -> str:
    cols = CENSUS_INT_COLUMNS
    return ", ".join(f"CAST({a} AS BIGINT) * CAST({b} AS BIGINT) AS {a}_x_{b}"
                     for i, a in enumerate(cols) for b in cols[i:])


_SQL_FIELDS = CENSUS_FIELDS
TYPED_ROWS_SQL = "SELECT " + ", ".join(_sql_field(c, t) for c, t in _SQL_FIELDS) + " FROM census_records"
COMPLETE_ROWS_SQL = (f"SELECT * FROM ({TYPED_ROWS_SQL}) WHERE "
                     + " AND ".join(f"{c} IS NOT NULL" for c, _ in _SQL_FIELDS))
MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS rows FROM ({TYPED_ROWS_SQL})" for c, _ in _SQL_FIELDS)
PAIR_PRODUCTS_SQL = f"SELECT *, {_sql_products()} FROM ({TYPED_ROWS_SQL})"
CAPITAL_GAIN_BY_MARITAL_SQL = (f"SELECT marital_status, avg(capital_gain) AS average_capital_gain "
                               f"FROM ({COMPLETE_ROWS_SQL}) GROUP BY marital_status")
INCOME_SHARE_BY_EDUCATION_SQL = (
    f"SELECT education, CAST(count(*) AS BIGINT) AS total, avg(CAST(income IN ('>50K', '>50K.') AS DOUBLE)) AS income_share "
    f"FROM ({COMPLETE_ROWS_SQL}) GROUP BY education")
LIKE_FOR_LIKE_INCOME_SQL = (
    f"WITH rated AS (SELECT *, CAST(income IN ('>50K', '>50K.') AS INTEGER) AS high, "
    f"avg(CAST(income IN ('>50K', '>50K.') AS DOUBLE)) OVER (PARTITION BY education, occupation) AS rate FROM ({COMPLETE_ROWS_SQL})) "
    + " UNION ALL ".join(f"SELECT '{a}' AS attribute, {a} AS value, count(*) AS total, CAST(sum(high) AS BIGINT) AS above, sum(rate) AS expected, "
                         f"sum(high) / nullif(sum(rate), 0) AS ratio FROM rated GROUP BY {a}" for a in ("sex", "race", "marital_status")))
DIVORCED_ROWS_SQL = f"SELECT * FROM ({COMPLETE_ROWS_SQL}) WHERE marital_status = 'Divorced'"
MARITAL_JOIN_SQL = (f"SELECT c.*, s.marital_status_statistics, s.male, s.female FROM ({TYPED_ROWS_SQL}) c "
                    f"FULL OUTER JOIN marital_status_stats s ON c.marital_status = s.marital_status_statistics")
ENRICH_SQL = (f"SELECT c.*, s.marital_status_statistics, s.male, s.female "
              f"FROM (SELECT *, {_sql_products()} FROM ({COMPLETE_ROWS_SQL})) c "
              f"FULL OUTER JOIN marital_status_stats s ON c.marital_status = s.marital_status_statistics")
AGE_30_50_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM ({TYPED_ROWS_SQL}) WHERE age BETWEEN 30 AND 50" for c in CENSUS_INT_COLUMNS)
