"""The two candidate models, fitted with distributed Spark ML, and scoring.

* ``logreg_baseline``: L2 logistic regression on standardised features. Minimising
  Σ log(1 + exp(−y·(b + w·x))) + ½‖w‖²/C equals Spark's objective
  (1/n)·Σ loss + (λ/2)‖w‖² with λ = 1/(C·n), elastic-net 0, no internal
  standardisation and an unpenalised intercept.
* ``gradient_boosting``: Spark's gradient-boosted trees on unscaled features.

Scoring a logistic model is a single arithmetic expression over the feature columns;
scoring trees runs the fitted model's JVM transform. Neither uses a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.features import logistic_probability
from modelyard.sources.lake import ensure_checkpoint_dir
from modelyard.spec import FEATURES, LABEL, PROBABILITY


@dataclass(frozen=True)
class LogisticFit:
    intercept: float
    weights: tuple[float, ...]
    features: tuple[str, ...]
    iterations: int

    def probability(self) -> F.Column:
        return logistic_probability(self.intercept, self.weights, self.features)


def _assembled(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    vec = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return vec.transform(df.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double").alias("label")))


def _fit_partitions(rows: int, rows_per_partition: int = 1_000_000, minimum: int = 4) -> int:
    return max(minimum, -(-rows // rows_per_partition))


def train_logistic(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    c: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> LogisticFit:
    """Fit the L2 logistic regression; ``train`` is already standardised.

    Each optimiser iteration is one distributed aggregation, so the input is sized to
    about a million rows per partition (at least four) to keep per-task overhead low."""
    n = train.count()
    data = _assembled(train.repartition(_fit_partitions(n)), features, label).cache()
    if n == 0:
        raise ValueError("cannot fit a logistic model on an empty train split")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(data)
    data.unpersist()
    return LogisticFit(
        float(model.intercept),
        tuple(float(w) for w in model.coefficients.toArray()),
        tuple(features),
        int(model.summary.totalIterations),
    )


def train_boosted_trees(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    trees: int = 200,
    depth: int = 3,
    rate: float = 0.1,
    seed: int = 42,
) -> GBTClassificationModel:
    """Fit gradient-boosted classification trees on unscaled features.

    Spark runs a few jobs per tree, so per-job overhead dominates on small inputs; the
    input is sized to about a million rows per partition (at least four). Each tree adds
    a step to the lineage of the running predictions, so they are checkpointed every ten
    trees to the session's checkpoint directory (set to a folder under the shared root
    when the session has none); without that, a few hundred trees overflow the stack."""
    ensure_checkpoint_dir(train.sparkSession)
    data = _assembled(train.repartition(_fit_partitions(train.count())), features, label).cache()
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate,
        seed=seed,
        lossType="logistic",
        cacheNodeIds=False,
        checkpointInterval=10,
    )
    model = gbt.fit(data)
    data.unpersist()
    return model


def with_probability(df: DataFrame, model, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``churn_probability`` from a fitted tree model or from (intercept, weights) on the
    unscaled features."""
    if isinstance(model, GBTClassificationModel):
        return score_trees(model, df, features)
    return df.withColumn(PROBABILITY, logistic_probability(*model, features))


def score_trees(model: GBTClassificationModel, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``churn_probability`` = P(label 1) from a fitted tree model."""
    casted = df.withColumns({f"_x_{f}": F.col(f).cast("double") for f in features})
    vec = VectorAssembler(inputCols=[f"_x_{f}" for f in features], outputCol="_features", handleInvalid="error")
    model = model.copy()
    model.setFeaturesCol("_features").setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
    out = model.transform(vec.transform(casted))
    return out.withColumn(PROBABILITY, vector_to_array("_prob")[1]).drop(
        "_features", "_prob", "_raw", "_pred", *[f"_x_{f}" for f in features]
    )
