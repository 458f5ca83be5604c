import math

import pytest
from pyspark.sql import functions as F

from tabforge.plans import heart
from tests.compare import rows_match

CASES = [
    (heart.heart_clean, heart.CLEAN_SQL),
    (heart.heart_fill_values, heart.FILL_VALUES_SQL),
    (heart.heart_feature_sets, heart.FEATURE_SETS_SQL),
    (heart.heart_smoke_impute_literal, heart.SMOKE_LITERAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_heart_matches_reference_sql(spark, sf001, query, sql):
    ok, msg = rows_match(query(spark, sf001), sf001, sql)
    assert ok, msg


def test_random_split_is_reproducible_and_sized(spark, sf001):
    a = heart.heart_random_split(spark, sf001)
    rows = {(r.site, r.line_no): r.split for r in a.collect()}
    again = {(r.site, r.line_no): r.split for r in heart.heart_random_split(spark, sf001).repartition(3).collect()}
    assert rows == again
    n, t = len(rows), sum(1 for v in rows.values() if v == "test")
    assert abs(t - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_stratified_split_quota(spark, sf001):
    df = heart.heart_stratified_split(spark, sf001)
    got = df.groupBy("target").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in got:
        assert r.t == math.floor(0.1 * r.n + 0.5)


def test_stratified_folds_balanced(spark, sf001):
    df = heart.heart_stratified_folds(spark, sf001)
    sizes = df.groupBy("target", "fold").count().collect()
    by = {}
    for r in sizes:
        by.setdefault(r.target, []).append(r["count"])
    for counts in by.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_scraped_imputation_uses_latest_survey_page(spark, sf001):
    out = heart.heart_smoke_impute_scraped(spark, sf001)
    rows = out.collect()
    assert len(rows) == heart.heart_clean(spark, sf001).count()
    observed = [r for r in rows if r.smoke is not None]
    assert all(r.smoke_source_1 == float(r.smoke) for r in observed)
    filled = [r for r in rows if r.smoke is None and r.smoke_source_1 is not None]
    assert filled and all(0 <= r.smoke_source_1 <= 1 for r in filled)


def test_scraped_imputation_uses_the_latest_pages_rates(spark, sf001):
    import os

    import duckdb

    page = duckdb.connect().execute(
        f"SELECT page_id FROM '{os.path.join(sf001, 'rate_pages.parquet')}' WHERE url = ? "
        "ORDER BY fetched_at DESC, page_id DESC LIMIT 1", [heart.SURVEY_URL]).fetchall()[0][0]
    rates = {r.band: r.rate for r in heart.rate_page_extract(spark, sf001).where(F.col("page_id") == page).collect()}
    bands = [(lo, hi, label) for lo, hi, label in heart.SCRAPED_BANDS]

    def band_of(age):
        a = int(age)
        for lo, hi, label in bands:
            if a >= lo and (hi is None or a <= hi):
                return label
        return None

    rows = heart.heart_smoke_impute_scraped(spark, sf001).where(F.col("smoke").isNull()).collect()
    assert rows
    for r in rows:
        want = rates.get(band_of(r.age)) if r.age is not None else None
        assert r.smoke_source_1 == want
