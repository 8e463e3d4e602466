"""One-vs-rest logistic regression with L2 regularisation, fitted with MLlib."""

import json
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import evaluate_once
from tabwright.models.training import (
    PREDICTION,
    class_totals,
    run_concurrently,
    row_weight,
    task_count,
)
from tabwright.operators.encoding import FEATURES, feature_names
from tabwright.workspace import cached

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-8
_TASK_OVERHEAD_ROWS = 5_000


class Coefficients(NamedTuple):
    """The coefficients of the one-vs-rest classifier for a single class."""

    code: int
    intercept: float
    weights: list[float]


class LogisticModel(Model):
    """A fitted one-vs-rest model. ``transform`` adds the top-scoring class code as ``prediction``.

    Scoring is a column expression, since ``OneVsRestModel`` would call Python for every row.
    """

    def __init__(self, classes: list[Coefficients], means: list[float], c: float):
        super().__init__()
        self.classes = classes
        self.means = means
        self.c = c

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def sort_key(model: Column) -> Column:
            return F.struct(
                (-_margin(model)).alias("doubt"), model["code"].alias("code")
            )

        prediction = F.array_min(F.transform(self._as_literal(), sort_key))["code"]
        imputed_df = dataset.withColumn(
            "_filled", evaluate_once(_impute_features(self.means))
        )
        return imputed_df.select(*dataset.columns, prediction.alias(PREDICTION))

    def describe(self, df: DataFrame, label: str) -> DataFrame:
        """Return each class's coefficients and regularised loss on ``df``."""
        code = F.col("model.code")
        models = self._as_literal()
        is_positive = F.col(label) == code
        signed_margin = F.when(is_positive, -1).otherwise(1) * _margin(F.col("model"))
        error = F.col("error")
        loss = F.greatest(error, F.lit(0.0)) + F.log1p(F.exp(-F.abs(error)))
        totals_df = (
            df.withColumn("_filled", evaluate_once(_impute_features(self.means)))
            .select("*", F.posexplode(models).alias("index", "model"))
            .select(
                "index", is_positive.alias("is_positive"), signed_margin.alias("error")
            )
            .groupBy("index")
            .agg(
                F.count("*").alias("n_records"),
                F.count_if("is_positive").alias("n_positive"),
                F.sum(loss).alias("loss"),
            )
        )
        weights = F.col("model.weights")
        return totals_df.withColumn("model", F.get(models, "index")).select(
            code.alias(label),
            "n_records",
            "n_positive",
            "model.intercept",
            weights,
            (self.c * F.col("loss") + _dot(weights, weights) / 2).alias("objective"),
        )

    def _as_literal(self) -> Column:
        models_json = json.dumps([model._asdict() for model in self.classes])
        return F.from_json(
            F.lit(models_json),
            "array<struct<code: int, intercept: double, weights: array<double>>>",
        )


def train_logistic(
    df: DataFrame, label: str, c: float = 1.0, weight: str | None = None
) -> LogisticModel:
    """Fit one classifier per class, minimising ``c * sum(log_loss) + sum(coefficients ** 2) / 2``.

    Features are not scaled, the intercept is not regularised, and null features are imputed with
    their training mean.
    """
    classes = class_totals(df, label, weight)
    train_df = df.select(FEATURES, label, row_weight(weight).alias("_weight"))
    train_df = train_df.repartition(
        task_count(sum(total.rows for total in classes), _TASK_OVERHEAD_ROWS)
    )
    with cached(train_df):
        mean_exprs = (F.avg(F.col(FEATURES)[i]) for i in range(len(feature_names(df))))
        means = [mean or 0.0 for mean in train_df.agg(*mean_exprs).first()]
        vector_df = train_df.withColumn(
            "_vector", array_to_vector(_impute_features(means))
        )

        def fit_class(code: int) -> Coefficients:
            estimator = LogisticRegression(
                featuresCol="_vector",
                labelCol="_label",
                weightCol="_weight",
                # MLlib averages the loss, so the penalty is divided by the total weight too.
                regParam=1 / (c * sum(total.weight for total in classes)),
                standardization=False,
                maxIter=_MAX_ITERATIONS,
                tol=_TOLERANCE,
            )
            binary_label = (F.col(label) == code).cast("double")
            model = estimator.fit(vector_df.withColumn("_label", binary_label))
            return Coefficients(
                code, model.intercept, model.coefficients.toArray().tolist()
            )

        coefficients = run_concurrently(
            df.sparkSession, fit_class, [total.code for total in classes]
        )
    return LogisticModel(coefficients, means, c)


def _impute_features(means: list[float]) -> Column:
    return F.zip_with(
        FEATURES, F.lit(means), lambda value, mean: F.coalesce(value, mean)
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _margin(model: Column) -> Column:
    return model["intercept"] + _dot(model["weights"], F.col("_filled"))
