"""Model fitting, tuning and evaluation on MLlib.

Penalties are stated the way the objectives are written: ``C`` multiplies the
summed loss and the squared-norm term is ``|w|^2 / 2``. MLlib minimises the
mean loss plus ``regParam / 2 * |w|^2``, so ``regParam = 1 / (C * n)`` with
standardisation off gives the same optimum.

A Gaussian-kernel SVM is approximated with random Fourier features
(Rahimi and Recht, 2007), computed per Arrow batch, followed by a linear SVM; the kernel width follows the "scale" rule
``gamma = 1 / (d * Var(X))`` over all training feature values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack feature columns, cast to double, into one vector column."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(cast)


def pooled_variance(df: DataFrame, features: Sequence[str]) -> float:
    """Population variance of all feature values pooled together."""
    n = len(features)
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)],
                 *[F.sum(F.col(c).cast("double") ** 2).alias(f"q{i}") for i, c in enumerate(features)]).first()
    total = row["n"] * n
    if total == 0:
        return 0.0
    s = sum(row[f"s{i}"] or 0.0 for i in range(n))
    q = sum(row[f"q{i}"] or 0.0 for i in range(n))
    return max(q / total - (s / total) ** 2, 0.0)


def scale_gamma(df: DataFrame, features: Sequence[str]) -> float:
    v = pooled_variance(df, features)
    return 1.0 / (len(features) * v) if v > 0 else 1.0


def fourier_features(df: DataFrame, features: Sequence[str], gamma: float, components: int = 200,
                     seed: int = 0, out: str = "features") -> DataFrame:
    """Random Fourier features approximating exp(-gamma |x - y|^2): each
    component is ``sqrt(2/D) cos(w . x + b)``. One Arrow-batched pandas UDF
    does the matrix product per batch with numpy (a plan with D * d native
    terms would be too large to compile)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(features), components))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)

    def project(xs: pd.Series) -> pd.Series:
        # Self-contained (numpy and pandas only) so executors need not import
        # this package.
        import numpy as np
        import pandas as pd

        x = np.vstack(xs.to_numpy()) if len(xs) else np.zeros((0, w.shape[0]))
        z = scale * np.cos(x @ w + b)
        return pd.Series(list(z))

    udf = F.pandas_udf(project, "array<double>")
    packed = F.array(*[F.col(c).cast("double") for c in features])
    return df.withColumn(out, array_to_vector(udf(packed)))


def logistic(c: float, n: int, max_iter: int = 200, tol: float = 1e-8) -> LogisticRegression:
    """L2 logistic regression minimising ``sum(log-loss) * C + |w|^2 / 2``."""
    return LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                              maxIter=max_iter, tol=tol, fitIntercept=True)


def linear_svm(c: float, n: int, max_iter: int = 200, tol: float = 1e-8) -> LinearSVC:
    """Soft-margin linear SVM minimising ``C * sum(hinge) + |w|^2 / 2``."""
    return LinearSVC(regParam=1.0 / (c * n), standardization=False, maxIter=max_iter, tol=tol,
                     fitIntercept=True)


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Share of rows predicted correctly (None for no rows)."""
    row = pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return row["a"]


def roc_auc(pred: DataFrame, label: str = "label", raw: str = "rawPrediction") -> float:
    """Exact (tie-aware) ROC AUC of the positive-class score."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw, metricName="areaUnderROC",
                                         numBins=0).evaluate(pred)


def prefix_scores(model, held_out: DataFrame, sizes: Sequence[int], folder: str) -> dict[int, tuple[float, float]]:
    """(ROC AUC, accuracy) of the first ``t`` trees of a fitted forest or boosted
    ensemble, for each ``t`` of ``sizes``. The model is saved to ``folder``, which
    gives the value of every leaf; one pass then finds the leaves of each row."""
    forest = isinstance(model, RandomForestClassificationModel)
    model = model.setLeafCol("leaf")
    model.write().overwrite().save(folder)
    stats = F.col("nodeData.impurityStats")
    value = stats[1] / F.aggregate(stats, F.lit(0.0), lambda a, b: a + b) if forest else F.col("nodeData.prediction")
    leaves = (held_out.sparkSession.read.parquet(f"{folder}/data").where("nodeData.leftChild < 0")
              .select("treeID", "nodeData.id", value.alias("value")).orderBy("treeID", "id").toPandas())
    weights = np.array(model.treeWeights)
    values = leaves["value"].to_numpy() * weights[leaves["treeID"]]
    first = np.searchsorted(leaves["treeID"], np.arange(len(weights)))
    last = np.array(sizes) - 1

    def votes(found: pd.Series) -> pd.Series:
        # Self-contained (numpy and pandas only) so executors need not import
        # this package.
        import numpy as np
        import pandas as pd

        if not len(found):
            return pd.Series([], dtype=object)
        return pd.Series(list(np.cumsum(values[np.vstack(found).astype(int) + first], axis=1)[:, last]))

    scored = model.transform(held_out).select("label", F.pandas_udf(votes, "array<double>")(vector_to_array("leaf")).alias("votes"))
    scored = scored.select("label", *[(F.col("votes")[i] - (t / 2 if forest else 0.0)).alias(f"s{t}")
                                      for i, t in enumerate(sizes)]).cache()
    accuracies = scored.agg(*[F.avg(((F.col(f"s{t}") > 0).cast("double") == F.col("label")).cast("double")).alias(f"s{t}")
                              for t in sizes]).first()
    out = {t: (roc_auc(scored, raw=f"s{t}"), accuracies[f"s{t}"]) for t in sizes}
    scored.unpersist()
    return out


def weighted_f1(pred: DataFrame, label: str = "label") -> float:
    return MulticlassClassificationEvaluator(labelCol=label, metricName="f1").evaluate(pred)


def positive_probability(pred: DataFrame, column: str = "probability", out: str = "p1") -> DataFrame:
    """Probability of class 1 as a plain double column."""
    return pred.withColumn(out, vector_to_array(F.col(column))[1])


def class_report(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                 classes: Sequence = (0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and support (0/0 taken as 0), plus
    accuracy, macro and support-weighted averages. Built from one small
    confusion-count aggregation."""
    spark = pred.sparkSession
    counts = {(r[label], r[prediction]): r["n"] for r in
              pred.groupBy(F.col(label).cast("int").alias(label), F.col(prediction).cast("int").alias(prediction))
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    rows = []
    for c in classes:
        tp = counts.get((c, c), 0)
        fp = sum(v for (y, p), v in counts.items() if p == c and y != c)
        fn = sum(v for (y, p), v in counts.items() if y == c and p != c)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows.append((str(c), prec, rec, f1, tp + fn))
    correct = sum(v for (y, p), v in counts.items() if y == p)
    acc = correct / total if total else 0.0
    macro = tuple(sum(r[i] for r in rows) / len(rows) for i in (1, 2, 3))
    weights = [r[4] for r in rows]
    wsum = sum(weights)
    weighted = tuple((sum(r[i] * r[4] for r in rows) / wsum) if wsum else 0.0 for i in (1, 2, 3))
    out = rows + [("accuracy", None, None, acc, total), ("macro avg", *macro, total),
                  ("weighted avg", *weighted, total)]
    return spark.createDataFrame(out, "label string, precision double, recall double, f1 double, support bigint")
