"""Risk model for credit applications: preparation learnt from training rows only, a
logistic regression on the prepared rows, and both kept so that later exports can be
prepared and scored with them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import newton
from tabforge.operators.clean import cap, fill_values, fit_fences
from tabforge.operators.features import one_hot_levels, replace_by_means, target_means
from tabforge.operators.models import roc_auc
from tabforge.operators.split import random_split
from tabforge.plans.credit import CAPPED, DAY_COLUMNS, ENCODED, ID, LABEL, NOMINAL, fit_fills, raw
from tabforge.session import run_dir
from tabforge.sources.typed import absolute

log = logging.getLogger(__name__)

NUMERIC = [*ENCODED, *CAPPED]
TEST_FRACTION, SEED = 0.1, 42


@dataclass(frozen=True)
class Preparation:
    """What cleaning learnt from the training rows: fill values, caps and mean labels per category."""

    fills: dict[str, object]
    fences: dict[str, tuple]
    means: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> Preparation:
        train = absolute(train, DAY_COLUMNS)
        fills = fit_fills(train)
        means = [target_means(train, c, LABEL).select(F.lit(c).alias("column_name"), F.col(c).alias("category"), F.col("__mean").alias("mean"))
                 for c in ENCODED]
        table = means[0]
        for more in means[1:]:
            table = table.unionByName(more)
        return cls(fills, fit_fences(fill_values(train, fills), CAPPED), table)

    def apply(self, df: DataFrame) -> DataFrame:
        """Prepare any export: the same numbers for every row, whether it was learnt from or not."""
        out = cap(fill_values(absolute(df, DAY_COLUMNS), self.fills), self.fences)
        for c in ENCODED:
            own = self.means.where(F.col("column_name") == c).select(F.col("category").alias("__cat"), F.col("mean").alias("__mean"))
            out = replace_by_means(out, c, own)
        return out

    def save(self, folder: str) -> None:
        """Write two tables: ``statistics``, one row for each column, and ``category_means``."""
        spark = self.means.sparkSession
        rows = []
        for c in dict.fromkeys([*self.fills, *self.fences]):
            fill, (lower, upper) = self.fills.get(c), self.fences.get(c, (None, None))
            text = isinstance(fill, str)
            rows.append((c, c in self.fills, fill if text else None, None if text or fill is None else float(fill), c in self.fences, lower, upper))
        spark.createDataFrame(rows, "column_name string, filled boolean, fill_text string, fill_number double, capped boolean, "
                                    "lower double, upper double").write.parquet(f"{folder}/statistics")
        self.means.write.parquet(f"{folder}/category_means")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preparation:
        rows = spark.read.parquet(f"{folder}/statistics").collect()
        return cls({r["column_name"]: r["fill_number"] if r["fill_text"] is None else r["fill_text"] for r in rows if r["filled"]},
                   {r["column_name"]: (r["lower"], r["upper"]) for r in rows if r["capped"]},
                   spark.read.parquet(f"{folder}/category_means"))


def model_table(applications: DataFrame, folder: str) -> DataFrame:
    """Applications ready for a risk model, with their ``split`` into train and test rows.

    The split hangs on the application's id alone, so copies of a row stay together. The
    preparation is kept in the new folder ``folder``.
    """
    rows = random_split(applications, [ID], TEST_FRACTION, SEED)
    Preparation.fit(rows.where("split = 'train'")).save(folder)
    return Preparation.load(applications.sparkSession, folder).apply(rows)


def credit_model_table(spark: SparkSession, base: str) -> DataFrame:
    return model_table(raw(spark, base), run_dir(spark, "credit_preparation"))


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression on prepared applications: one weight for each scaled number and text value."""

    levels: dict[str, list[str]]
    scales: list[float | None]
    weights: list[float]

    @classmethod
    def fit(cls, train: DataFrame) -> RiskModel:
        """Minimise the summed logistic loss plus half the squared weights, features scaled to unit deviation.

        The first text value of each column is the reference, without a feature. Features that
        never vary are left out: their weight is 0.
        """
        found = one_hot_levels(train, NOMINAL)
        levels = {c: found[c][1:] for c in NOMINAL}
        features = cls._features(levels)
        return cls(levels, *newton.scaled_logistic_regression(train, features, F.col(LABEL) == 1))

    @staticmethod
    def _features(levels: dict[str, Sequence[str]]) -> list[Column]:
        return [F.col(c).cast("double") for c in NUMERIC] + [
            F.coalesce(F.col(c) == F.lit(v), F.lit(False)).cast("double") for c in NOMINAL for v in levels[c]]

    def score(self, prepared: DataFrame) -> DataFrame:
        """Add ``margin`` and ``probability`` of repayment difficulties to prepared rows without missing numbers."""
        margin = newton.margin(self._features(self.levels), self.scales, self.weights)
        return prepared.withColumn("margin", margin).withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one row for each feature, in their order, and one for the intercept."""
        names = [(c, None) for c in NUMERIC] + [(c, v) for c in NOMINAL for v in self.levels[c]] + [("intercept", None)]
        rows = [(i, c, v, s, w) for i, ((c, v), s, w) in enumerate(zip(names, [*self.scales, None], self.weights))]
        spark.createDataFrame(rows, "place int, column_name string, level string, scale double, weight double").write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        rows = spark.read.parquet(folder).orderBy("place").collect()
        levels = {c: [r["level"] for r in rows if r["column_name"] == c] for c in NOMINAL}
        return cls(levels, [r["scale"] for r in rows[:-1]], [r["weight"] for r in rows])


def usable(prepared: DataFrame) -> DataFrame:
    """Rows with a label of 0 or 1 and no missing number."""
    return prepared.where(F.col(LABEL).isin(0, 1)).dropna(subset=NUMERIC)


def default_scoring(applications: DataFrame, folder: str) -> DataFrame:
    """Probability of repayment difficulties of every test application.

    The preparation, the model and the area under its ROC curve on the test rows are kept in
    the new folder ``folder``.
    """
    spark = applications.sparkSession
    model_table(applications, f"{folder}/preparation").write.parquet(f"{folder}/prepared")
    rows = usable(spark.read.parquet(f"{folder}/prepared"))
    RiskModel.fit(rows.where("split = 'train'")).save(spark, f"{folder}/model")
    scored = RiskModel.load(spark, f"{folder}/model").score(rows.where("split = 'test'"))
    scored.select(ID, LABEL, "margin", "probability").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    area = roc_auc(scored.withColumn("label", F.col(LABEL).cast("double")), raw="margin")
    log.info("area under the ROC curve on test applications: %.4f", area)
    spark.createDataFrame([(area,)], "test_auc double").write.parquet(f"{folder}/report")
    return scored.select(ID, LABEL, "probability")


def score_export(applications: DataFrame, folder: str) -> DataFrame:
    """Score a later export with the preparation and model kept in ``folder``; rows with a missing number give null."""
    spark = applications.sparkSession
    prepared = Preparation.load(spark, f"{folder}/preparation").apply(applications)
    return RiskModel.load(spark, f"{folder}/model").score(prepared).select(ID, "probability")


def credit_default_scoring(spark: SparkSession, base: str) -> DataFrame:
    return default_scoring(raw(spark, base), run_dir(spark, "credit_default_scoring"))
