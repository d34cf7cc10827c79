"""Score cleaned trips by their deviation from similar trips to detect meter faults and fraud.

Three signals are compared with a peer group baseline: fare per mile by distance and rate code, minutes per mile by
distance and time of day, and distance by route. The baseline is the group's median and interquartile range (IQR) on a
log scale, which makes it robust to outliers.

The smaller a peer group is, the more its baseline is shrunk toward a wider group, which is in turn shrunk toward the
global baseline. This ensures every trip gets a score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.ordered import exact_quantiles
from farehouse.sources.scratch import materialize

_STEPS_PER_LOG_UNIT = 100
_IQR_OF_STANDARD_NORMAL = 1.349

# Floor each group's spread at 8%. Otherwise any other amount in a flat-fare group would have an infinite deviation.
_MIN_SPREAD_STEPS = 8

# The wider group acts as a prior worth this many peers. It fits a trip less closely, so its spread is inflated.
_PRIOR_PEERS, _BORROWED_SPREAD = 10, 1.5


def _log_scale(column: str) -> str:
    return f"{_STEPS_PER_LOG_UNIT} * ln(double({column}) + 0.25)"


@dataclass(frozen=True)
class _Signal:
    """A metric expression (`level`) and its anomaly labels. Peers share both the `wide` and `narrow` grouping keys."""

    level: str
    wide: str
    narrow: str
    too_low: str
    too_high: str


_FARE, _MINUTES, _MILES = map(
    _log_scale, ("fare_amount", "trip_duration_minutes", "trip_distance")
)
# Bucket distances into bands about 10% wide.
_DISTANCE_BAND = f"floor({_MILES} / 10)"
_SIGNALS = {
    "fare": _Signal(
        f"{_FARE} - {_MILES}",
        _DISTANCE_BAND,
        "coalesce(ratecode_id, 0)",
        "fare too low",
        "fare too high",
    ),
    "duration": _Signal(
        f"{_MINUTES} - {_MILES}",
        _DISTANCE_BAND,
        "pickup_hour div 3",
        "too fast",
        "too slow",
    ),
    "distance": _Signal(
        _MILES,
        "pulocation_id",
        "dolocation_id",
        "distance too short",
        "distance too long",
    ),
}


@dataclass(frozen=True)
class TripBaseline:
    """Each signal's center (`usual`) and `spread`: globally as SQL expressions, and per wide and narrow group."""

    overall: Mapping[str, str]
    wide: DataFrame
    narrow: DataFrame


def fit_trip_baseline(trips_df: DataFrame) -> TripBaseline:
    """Fit the baseline for each signal in a single pass over the trips."""
    stack_args = ", ".join(
        f"'{name}', bigint({signal.wide}), bigint({signal.narrow}), int(rint({signal.level}))"
        for name, signal in _SIGNALS.items()
    )
    levels_df = trips_df.selectExpr(
        f"stack({len(_SIGNALS)}, {stack_args}) AS (signal, wide, narrow, level)"
    )
    histogram_df = materialize(
        levels_df.groupBy(*levels_df.columns).agg(F.count("*").alias("trips"))
    )

    def compute_group_stats(*keys: str) -> DataFrame:
        spread_expr = f"greatest((q3 - q1) / {_IQR_OF_STANDARD_NORMAL}D, {_MIN_SPREAD_STEPS}) AS spread"
        # Exclude the trip itself from its peer count, so a single-trip group gets zero weight.
        weight_expr = f"(group_size - 1) / (group_size - 1 + {_PRIOR_PEERS}) AS trust"
        quartiles_df = exact_quantiles(
            histogram_df, keys, "level", weight="trips", q1=0.25, usual=0.5, q3=0.75
        )
        return quartiles_df.selectExpr(*keys, "usual", spread_expr, weight_expr)

    def build_shrinkage_expr(prior_col: str) -> str:
        center_expr = f"trust * usual + (1 - trust) * {prior_col}.usual"
        spread_expr = f"pow(spread, trust) * pow({_BORROWED_SPREAD} * {prior_col}.spread, 1 - trust)"
        return f"struct({center_expr} AS usual, {spread_expr} AS spread)"

    global_stats = dict.fromkeys(
        _SIGNALS, "struct(double(NULL) AS usual, double(NULL) AS spread)"
    )
    for row in compute_group_stats("signal").collect():
        global_stats[row.signal] = (
            f"struct({row.usual}D AS usual, {row.spread}D AS spread)"
        )
    global_cases = " ".join(
        f"WHEN '{name}' THEN {stats_expr}" for name, stats_expr in global_stats.items()
    )
    wide_df = materialize(
        compute_group_stats("signal", "wide")
        .selectExpr("*", f"CASE signal {global_cases} END AS of_all")
        .selectExpr("signal", "wide", f"{build_shrinkage_expr('of_all')} AS of_wide")
    )
    narrow_df = materialize(
        compute_group_stats("signal", "wide", "narrow")
        .join(wide_df, ["signal", "wide"])
        .selectExpr(
            "signal",
            "wide",
            "narrow",
            f"{build_shrinkage_expr('of_wide')} AS of_narrow",
        )
    )
    return TripBaseline(global_stats, wide_df, narrow_df)


def score_trips(
    trips_df: DataFrame, baseline: TripBaseline, threshold: float = 6.0
) -> DataFrame:
    """Add each signal's deviation as a robust z-score, and their Euclidean norm as `anomaly_score`.

    Trips scoring at or above `threshold` are flagged with `is_anomaly`, and `reason` names their largest deviation.
    Trips whose group is missing from `baseline` fall back to the next wider group.
    """
    scored_df = trips_df
    for name, signal in _SIGNALS.items():
        wide_df, narrow_df = (
            df.filter(f"signal = '{name}'").drop("signal")
            for df in (baseline.wide, baseline.narrow)
        )
        scored_df = (
            scored_df.selectExpr(
                "*",
                f"bigint({signal.wide}) AS wide",
                f"bigint({signal.narrow}) AS narrow",
            )
            .join(narrow_df, ["wide", "narrow"], "left")
            .join(wide_df, "wide", "left")
            .selectExpr(
                "*", f"coalesce(of_narrow, of_wide, {baseline.overall[name]}) AS peers"
            )
            .selectExpr(
                *scored_df.columns,
                f"({signal.level} - peers.usual) / peers.spread AS {name}_deviation",
            )
        )

    deviation_cols = [f"{name}_deviation" for name in _SIGNALS]
    score_expr = f"sqrt({' + '.join(f'{name} * {name}' for name in deviation_cols)})"
    max_deviation_expr = (
        f"greatest({', '.join(f'abs({name})' for name in deviation_cols)})"
    )
    reason_cases = " ".join(
        f"WHEN abs({name}) THEN if({name} < 0, '{signal.too_low}', '{signal.too_high}')"
        for name, signal in zip(deviation_cols, _SIGNALS.values())
    )
    return scored_df.selectExpr(
        "*", f"{score_expr} AS anomaly_score", f"{max_deviation_expr} AS largest"
    ).selectExpr(
        "* EXCEPT (largest)",
        f"anomaly_score >= {threshold} AS is_anomaly",
        f"if(anomaly_score >= {threshold}, CASE largest {reason_cases} END, NULL) AS reason",
    )
