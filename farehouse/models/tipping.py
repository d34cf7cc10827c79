"""Predict whether a card payer tips at least 20% of the fare. Cash tips are not recorded, so only card trips are used.

Uses logistic regression on vendor, pickup zone and borough, hour and fare. Trips with identical features are
pre-aggregated into weighted groups, so the solver iterates over the aggregates and the trips are scanned only once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.labels import CARD_PAYMENT
from farehouse.models.linear import (
    HOUR_OF_WEEK,
    LinearModel,
    category_columns,
    fit_linear,
)
from farehouse.operators.joins import with_borough
from farehouse.sources.scratch import materialize_and_measure

_CATEGORICAL_FEATURES = {
    "vendor": "vendor_id",
    "district": "borough",
    "pickup_zone": "pulocation_id",
    "hour": HOUR_OF_WEEK,
}
_NUMERIC_FEATURES = {"log_fare": "rint(4 * log1p(double(fare_amount))) / 4"}

# Precision of the Gaussian prior on each weight. It shrinks low-volume zones toward their borough.
_PRIOR_PRECISION = 5.0


def build_tip_training_set(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a positive fare and a recorded tip, and add the `generous` label."""
    card_trips = trips.filter(
        f"payment_type = {CARD_PAYMENT} AND fare_amount > 0 AND tip_amount IS NOT NULL"
    )
    return card_trips.selectExpr("*", "5 * tip_amount >= fare_amount AS generous")


def fit_tip_model(labelled_trips: DataFrame, zones: DataFrame) -> LinearModel | None:
    """Fit the tip model on the output of `build_tip_training_set`. Return None if the input is empty."""
    group_cols = [
        *category_columns(_CATEGORICAL_FEATURES),
        F.expr("double(generous) AS label"),
    ]
    group_cols += [
        F.expr(f"{sql} AS {name}") for name, sql in _NUMERIC_FEATURES.items()
    ]
    training_df, metrics = materialize_and_measure(
        with_borough(labelled_trips, zones, "pulocation_id")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("trips")),
        trips=F.sum("trips"),
    )
    if not metrics["trips"]:
        return None
    regression = LogisticRegression(
        weightCol="trips",
        regParam=_PRIOR_PRECISION / metrics["trips"],
        standardization=False,
        tol=1e-4,
    )
    return fit_linear(regression, training_df, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)


def score_tips(
    model: LinearModel | None, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add the predicted `probability` of a generous tip. Return no rows if `model` is None."""
    if model is None:
        return trips.filter("false").selectExpr("*", "0D AS probability")
    scored = model.with_score(with_borough(trips, zones, "pulocation_id"))
    return scored.select(*trips.columns, F.expr("1 / (1 + exp(-score)) AS probability"))
