"""Linear trip models, fitted with Spark ML and scored with lookup joins and a plain SQL expression.

Features map names to SQL. Numeric features get a slope, and categorical features a weight per level seen in training.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_OF_WEEK = "pickup_hour + if(is_weekend, 24, 0)"


def category_columns(categorical: Mapping[str, str]) -> list[Column]:
    """Return each categorical feature as a string column, encoding null as a separate level."""
    return [
        F.expr(f"coalesce(concat('=', string({sql})), 'null') AS {name}")
        for name, sql in categorical.items()
    ]


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept, plus numeric slopes and categorical weights keyed by each feature's SQL expression."""

    intercept: float
    slopes: Mapping[str, float]
    weights: Mapping[str, Mapping[str, float]]

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add the linear predictor as `score`. Unseen levels get zero weight, which treats them as average."""
        score = sum(
            (slope * F.expr(sql) for sql, slope in self.slopes.items()),
            F.lit(self.intercept),
        )
        scored = df.withColumn("score", score)
        for sql, weights in self.weights.items():
            lookup = df.sparkSession.createDataFrame(
                pa.table({"level": [*weights], "weight": [*weights.values()]})
            )
            scored = (
                scored.select("*", *category_columns({"level": sql}))
                .join(lookup, "level", "left")
                .select(*df.columns, F.expr("score + coalesce(weight, 0) AS score"))
            )
        return scored


def fit_linear(
    regression: Estimator,
    training_df: DataFrame,
    numeric: Mapping[str, str],
    categorical: Mapping[str, str],
) -> LinearModel:
    """Fit a linear or logistic regression on data with the `category_columns` and one column per numeric feature."""
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical] for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=list(categorical),
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False),
        VectorAssembler(inputCols=[*numeric, *vector_cols], outputCol="features"),
        regression,
    ]
    indexer, *_, model = Pipeline(stages=stages).fit(training_df).stages
    coefficients = iter(model.coefficients.toArray().tolist())
    slopes = dict(zip(numeric.values(), coefficients))
    weights = {
        sql: dict(zip(levels, coefficients))
        for sql, levels in zip(categorical.values(), indexer.labelsArray)
    }
    return LinearModel(model.intercept, slopes, weights)
