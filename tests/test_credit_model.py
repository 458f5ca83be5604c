"""Preparation and risk model against plain pandas versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabforge.plans import credit, credit_model
from tabforge.session import run_dir


def plain_preparation(rows: pd.DataFrame) -> pd.DataFrame:
    """All cleaning steps with statistics of the training rows."""
    rows, train = rows.copy(), rows["split"] == "train"
    for c in credit.DAY_COLUMNS:
        rows[c] = rows[c].abs()
    counts = rows.loc[train, "HOUSETYPE_MODE"].value_counts()
    rows["HOUSETYPE_MODE"] = rows["HOUSETYPE_MODE"].where(rows["HOUSETYPE_MODE"].notna(), min(counts[counts == counts.max()].index))
    for c in credit.MEDIAN_FILL:
        rows[c] = rows[c].fillna(rows.loc[train, c].median())
    rows[credit.ZERO_FILL[0]] = rows[credit.ZERO_FILL[0]].fillna(0.0)
    for c in credit.CAPPED:
        low, high = rows.loc[train, c].astype(float).quantile([0.25, 0.75])
        rows[c] = rows[c].astype(float).clip(low - 1.5 * (high - low), high + 1.5 * (high - low))
    for c in credit.ENCODED:
        rows[c] = rows[c].map(rows[train].groupby(c)["TARGET"].mean()).astype(float)
    return rows


def ordered(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(list(rows.columns), ignore_index=True)


@pytest.fixture(scope="module")
def applications(spark, sf0001):
    rows = credit.raw(spark, sf0001).cache()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def table(spark, applications):
    rows = credit_model.model_table(applications, run_dir(spark, "credit_preparation")).cache()
    yield rows
    rows.unpersist()


def test_statistics_come_from_training_rows(applications, table):
    split = {r[0]: r[1] for r in table.select(credit.ID, "split").distinct().collect()}
    assert set(split.values()) == {"train", "test"} and len(split) == table.select(credit.ID).distinct().count()
    rows = applications.toPandas()
    rows["split"] = rows[credit.ID].map(split)
    got, want = ordered(table.toPandas()), ordered(plain_preparation(rows)[table.columns])
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9)


def test_a_test_row_changes_no_other_row(spark, applications, table):
    odd = table.where("split = 'test'").first()[credit.ID]
    changed = applications.withColumn("AMT_CREDIT", F.when(F.col(credit.ID) == odd, 1e12).otherwise(F.col("AMT_CREDIT"))) \
        .withColumn("CODE_GENDER", F.when(F.col(credit.ID) == odd, "new").otherwise(F.col("CODE_GENDER")))
    again = credit_model.model_table(changed, run_dir(spark, "credit_preparation"))
    assert table.where(F.col(credit.ID) != odd).exceptAll(again).isEmpty()
    assert again.where(F.col(credit.ID) == odd).first()["CODE_GENDER"] is None


def test_columns_without_training_values(spark, applications):
    rows = applications.withColumn("EXT_SOURCE_1", F.lit(None).cast("double")).withColumn("AMT_REQ_CREDIT_BUREAU_YEAR", F.lit(None).cast("double"))
    got = credit_model.model_table(rows, run_dir(spark, "credit_preparation"))
    assert got.where("EXT_SOURCE_1 is not null or AMT_REQ_CREDIT_BUREAU_YEAR <> 0").isEmpty()


def test_scores_equal_a_plain_solver(spark, applications):
    folder = run_dir(spark, "credit_default_scoring")
    got = credit_model.default_scoring(applications, folder).toPandas()
    rows = credit_model.usable(spark.read.parquet(f"{folder}/prepared")).toPandas()
    train = (rows["split"] == "train").to_numpy()
    x = [rows[c].astype(float) for c in credit_model.NUMERIC]
    for c in credit.NOMINAL:
        x += [(rows[c] == v).astype(float) for v in sorted(rows.loc[train, c].dropna().unique())[1:]]
    x = np.column_stack(x)
    x = x[:, x[train].min(axis=0) < x[train].max(axis=0)]
    x = np.column_stack([x / x[train].std(axis=0, ddof=1), np.ones(len(x))])
    y, w, penalty = np.where(rows["TARGET"] == 1, 1.0, -1.0), np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 0)
    for _ in range(50):
        wrong = 1 / (1 + np.exp(y[train] * (x[train] @ w)))
        slope = penalty * w - x[train].T @ (y[train] * wrong)
        w -= np.linalg.solve((x[train].T * (wrong * (1 - wrong))) @ x[train] + np.diag(penalty), slope)
    rows["probability"] = 1 / (1 + np.exp(-x @ w))
    want = rows.loc[~train, ["SK_ID_CURR", "TARGET", "probability"]]
    pd.testing.assert_frame_equal(ordered(got), ordered(want), check_dtype=False, rtol=1e-7)
    assert 0 <= spark.read.parquet(f"{folder}/report").first()["test_auc"] <= 1

    later = credit_model.score_export(applications, folder)
    assert later.count() == applications.count()
    known = later.join(spark.createDataFrame(got).select("SK_ID_CURR", F.col("probability").alias("before")).distinct(), "SK_ID_CURR")
    assert known.count() and known.where("abs(probability - before) > 1e-12").isEmpty()
