"""How long a trip will take, from its distance, zones and start time.

A ridge regression on the logarithm of the duration, so that traffic and zones act as factors. Similar trips are first
merged into weighted cells, in the only pass over the trips. No trip is set aside as a meter fault: a cell's median is
not moved by absurd durations, and absurd distances fall into bands that have weights of their own.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.models.linear import (
    HOUR_OF_WEEK,
    LinearModel,
    category_columns,
    fit_linear,
)
from farehouse.sources.scratch import materialize_and_measure

# Both measures are stored in hundredths. Half of one is added so that zero has a logarithm.
_LOG_MILES = "ln(double(trip_distance) + 0.005)"
_LOG_MINUTES = "ln(double(trip_duration_minutes) + 0.005)"

_NUMERIC_FEATURES = {"log_miles": _LOG_MILES}
_CATEGORICAL_FEATURES = {
    "hour": HOUR_OF_WEEK,
    "pickup_zone": "pulocation_id",
    "dropoff_zone": "dolocation_id",
    "distance_band": f"floor(3 * {_LOG_MILES})",
}

# A zone, hour or band starts out as if it had this many average trips.
_PRIOR_TRIPS = 5.0


def fit_duration_model(trips: DataFrame) -> LinearModel | None:
    """Learn from clean trips. Returns None if there are none."""
    cells, seen = materialize_and_measure(
        trips.groupBy(*category_columns(_CATEGORICAL_FEATURES)).agg(
            F.expr(f"avg({_LOG_MILES}) AS log_miles"),
            F.expr(f"percentile_approx({_LOG_MINUTES}, 0.5, 200) AS label"),
            F.expr("count(1) AS trips"),
        ),
        trips=F.sum("trips"),
    )
    if not seen["trips"]:
        return None
    # A trace of L1 selects the solver that copes with features that never vary.
    regression = LinearRegression(
        weightCol="trips",
        regParam=_PRIOR_TRIPS / seen["trips"],
        elasticNetParam=0.001,
        standardization=False,
    )
    return fit_linear(regression, cells, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)


def predict_durations(model: LinearModel | None, trips: DataFrame) -> DataFrame:
    """The trips with `predicted_minutes`. An unseen zone counts as average. Without a model there are no rows."""
    if model is None:
        return trips.filter("false").selectExpr("*", "0D AS predicted_minutes")
    return model.with_score(trips).select(
        *trips.columns, F.exp("score").alias("predicted_minutes")
    )
