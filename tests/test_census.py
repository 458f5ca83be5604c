import pytest
from pyspark.sql import functions as F

from tabforge.plans import census
from tests.compare import rows_match

CASES = [
    (census.census_typed_read, census.TYPED_ROWS_SQL),
    (census.census_missing_counts, census.MISSING_COUNTS_SQL),
    (census.census_complete_rows, census.COMPLETE_ROWS_SQL),
    (census.census_pair_products, census.PAIR_PRODUCTS_SQL),
    (census.census_capital_gain_by_marital, census.CAPITAL_GAIN_BY_MARITAL_SQL),
    (census.census_income_share_by_education, census.INCOME_SHARE_BY_EDUCATION_SQL),
    (census.census_like_for_like_income, census.LIKE_FOR_LIKE_INCOME_SQL),
    (census.census_divorced_rows, census.DIVORCED_ROWS_SQL),
    (census.census_marital_join, census.MARITAL_JOIN_SQL),
    (census.census_age_30_50_summary, census.AGE_30_50_SUMMARY_SQL),
    (census.census_enrich, census.ENRICH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_census_matches_reference_sql(spark, sf001, query, sql):
    ok, msg = rows_match(query(spark, sf001), sf001, sql)
    assert ok, msg


def test_typed_read_edge_values(spark):
    from tabforge.sources.typed import CENSUS_COLUMNS, census_typed

    # Made-up census lines for the test: padded values, fractions, 'NaN', '?',
    # empty text, exponent notation and a null.
    raw = [[" 39", " State-gov", " 77516.0", " Bachelors", " 13", " Never-married", " Adm-clerical",
            " Not-in-family", " White", " Male", " 2174", " 0", " 40.5", " United-States", " <=50K"],
           ["-7.9", " ?", "NaN", "", None, "Divorced  ", " ?", " x", " y", " z", "1e3", "abc", "2.", "  ", ">50K."]]
    df = spark.createDataFrame(raw, ", ".join(f"{c} string" for c in CENSUS_COLUMNS))
    got = [r.asDict() for r in census_typed(df).collect()]
    assert got[0]["fnlwgt"] == 77516 and got[0]["hours_per_week"] == 40 and got[0]["workclass"] == "State-gov"
    assert got[1]["age"] == -7 and got[1]["fnlwgt"] is None and got[1]["education_num"] is None
    assert got[1]["workclass"] == "?" and got[1]["education"] == "" and got[1]["marital_status"] == "Divorced"
    assert got[1]["capital_gain"] == 1000 and got[1]["capital_loss"] is None and got[1]["hours_per_week"] == 2


def test_full_join_keeps_unmatched_on_both_sides(spark):
    from tabforge.operators.relational import full_join_small

    big = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "a")], "id int, k string")
    small = spark.createDataFrame([("a", 1.0), ("z", 2.0)], "sk string, v double")
    rows = sorted(full_join_small(big, small, "k", "sk").collect(), key=lambda r: (r.id is None, r.id or 0))
    assert [(r.id, r.k, r.sk, r.v) for r in rows] == [
        (1, "a", "a", 1.0), (2, "b", None, None), (3, None, None, None), (4, "a", "a", 1.0), (None, None, "z", 2.0)]


def test_pair_products_do_not_overflow(spark):
    from tabforge.operators.features import pair_products

    df = spark.createDataFrame([(1_500_000, 3), (None, 2)], "a int, b int")
    r = pair_products(df, ["a", "b"]).orderBy(F.col("a").asc_nulls_last()).collect()
    assert r[0]["a_x_a"] == 2_250_000_000_000 and r[0]["a_x_b"] == 4_500_000
    assert r[1]["a_x_a"] is None and r[1]["b_x_b"] == 4
