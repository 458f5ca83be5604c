import pytest

from tabforge.plans import credit
from tests.compare import rows_match

CASES = [
    (credit.credit_missing_report, credit.MISSING_REPORT_SQL),
    (credit.credit_missing_before_after, credit.MISSING_BEFORE_AFTER_SQL),
    (credit.credit_target_domain_check, credit.TARGET_DOMAIN_CHECK_SQL),
    (credit.credit_category_profile, credit.CATEGORY_PROFILE_SQL),
    (credit.credit_median_impute, credit.MEDIAN_IMPUTE_SQL),
    (credit.credit_outlier_cap, credit.OUTLIER_CAP_SQL),
    (credit.credit_category_target_rates, credit.CATEGORY_TARGET_RATES_SQL),
    (credit.credit_outlier_rows, credit.OUTLIER_ROWS_SQL),
    (credit.credit_numeric_profile, credit.NUMERIC_PROFILE_SQL),
    (credit.credit_box_stats, credit.BOX_STATS_SQL),
    (credit.credit_density_grid, credit.DENSITY_GRID_SQL),
    (credit.credit_target_encode, credit.TARGET_ENCODE_SQL),
    (credit.credit_score_auc, credit.SCORE_AUC_SQL),
    (credit.credit_predictor_strength, credit.PREDICTOR_STRENGTH_SQL),
    (credit.credit_clean_load, credit.CLEAN_LOAD_SQL),
    (credit.credit_raw_load, credit.RAW_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_credit_matches_reference_sql(spark, sf001, query, sql):
    ok, msg = rows_match(query(spark, sf001), sf001, sql)
    assert ok, msg


def test_approx_quantiles_within_rank_error(spark, sf001):
    import os

    import duckdb

    got = {r.column_name: r for r in credit.credit_approx_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    path = os.path.join(sf001, "credit_applications.parquet")
    for c in credit.CAPPED:
        expr = f"abs({c})" if c in credit.DAY_COLUMNS else c
        vals = sorted(v for (v,) in con.execute(f"SELECT {expr} FROM '{path}' WHERE {c} IS NOT NULL").fetchall())
        n = len(vals)
        r = got[c]
        assert r["count"] == n and r.q1 <= r.median <= r.q3
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (c, q)
