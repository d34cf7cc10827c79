"""Forecast hourly pickups per zone from the weekly seasonality of historical trips."""

from __future__ import annotations

from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import DAY_NAMES, hour_start
from farehouse.period import Period
from farehouse.sources.scratch import materialize

_SATURDAY = DAY_NAMES.index("Saturday")

# A zone's daily profile outweighs the citywide prior once the zone has this many trips.
_PRIOR_TRIPS = 150

# An hour-of-week mean affects the forecast only if it is more than this many standard errors from the zone's baseline.
_STANDARD_ERRORS = 2.5


def _hour_slot(day: str, hour: str) -> str:
    """Return SQL for the hourly `slot`: 0-23 on weekdays and 24-47 on weekends."""
    return f"{hour} + if(weekday({day}) >= {_SATURDAY}, 24, 0) AS slot"


def forecast_pickups(trips: DataFrame, training: Period, horizon: Period) -> DataFrame:
    """Return `predicted_trips` and `actual_trips` for each zone with training data and each hour of the horizon.

    The baseline distributes a zone's training trips over weekday and weekend hours. It is smoothed toward the citywide
    profile to avoid overfitting low-volume zones, then scaled by day-of-week seasonality. To capture weekly peaks, the
    forecast shifts toward the zone's mean for that weekday and hour to the extent that the difference exceeds sampling
    noise. The fit uses every trip in the training period and none outside it.
    """
    counts = materialize(
        trips.groupBy("pulocation_id", "pickup_date", "pickup_hour").agg(
            F.count("*").alias("trips")
        )
    )
    calendar = (
        _hour_slot("pickup_date", "pickup_hour"),
        "weekday(pickup_date) AS weekday",
    )
    history = counts.filter(
        F.col("pickup_date").between(training.first, training.last)
    ).selectExpr("*", *calendar)
    city_shares, day_shares = _citywide_seasonality(history, training)

    zone_slot_counts = history.groupBy("pulocation_id", "slot").agg(
        F.sum("trips").alias("slot_trips")
    )
    weekly_stats = history.groupBy("pulocation_id", "weekday", "pickup_hour").agg(
        F.expr("sum(trips) AS weekly_trips"),
        F.expr("sum(pow(trips, 2)) AS weekly_squares"),
    )
    slot_share = (
        F.col("slot_trips") + _PRIOR_TRIPS * F.lit(city_shares)[F.col("slot")]
    ) / F.expr(f"zone_trips + {_PRIOR_TRIPS}")
    baseline = F.col("zone_trips") * slot_share * F.lit(day_shares)[F.col("weekday")]
    return (
        history.groupBy("pulocation_id")
        .agg(F.sum("trips").alias("zone_trips"))
        .withColumn("pickup_date", horizon.each_day())
        .selectExpr("*", "explode(sequence(0, 23)) AS pickup_hour")
        .selectExpr("*", *calendar)
        .join(zone_slot_counts, ["pulocation_id", "slot"], "left")
        .join(weekly_stats, ["pulocation_id", "weekday", "pickup_hour"], "left")
        .join(counts, ["pulocation_id", "pickup_date", "pickup_hour"], "left")
        .fillna(0, ["slot_trips", "weekly_trips", "weekly_squares", "trips"])
        .select(
            "pulocation_id",
            hour_start("pickup_date", "pickup_hour").alias("hour_start"),
            F.col("trips").alias("actual_trips"),
            _weekly_mean_shrunk_toward(baseline, training).alias("predicted_trips"),
        )
    )


def _weekly_mean_shrunk_toward(baseline: Column, training: Period) -> Column:
    """Shrink the hour-of-week mean toward `baseline`, using between-week variance floored at the Poisson variance."""
    weekdays = [day.weekday() for day in training.days()]
    num_weeks = F.lit([weekdays.count(weekday) for weekday in range(7)])[
        F.col("weekday")
    ]
    mean, mean_square = (
        F.try_divide(total, num_weeks) for total in ("weekly_trips", "weekly_squares")
    )
    residual = mean - baseline
    shrinkage = F.try_divide(
        _STANDARD_ERRORS**2 * F.greatest(baseline, mean_square - mean**2),
        num_weeks * residual**2,
    )
    return F.when(shrinkage < 1, mean - shrinkage * residual).otherwise(baseline)


def _citywide_seasonality(
    history: DataFrame, training: Period
) -> tuple[list[float], list[float]]:
    """Return each slot's share of all trips, and each day of the week's median share of all weekday or weekend trips.

    Collects one count per training hour to the driver. The median is used because it is robust to days with outages.
    """
    by_slot = [0] * 48
    by_day = dict.fromkeys(training.days(), 0)
    for day, slot, trips in (
        history.groupBy("pickup_date", "slot").sum("trips").collect()
    ):
        by_slot[slot] += trips
        by_day[day] += trips

    def get_day_share(weekday: int) -> float:
        same_type = [
            trips
            for day, trips in by_day.items()
            if (day.weekday() >= _SATURDAY) == (weekday >= _SATURDAY)
        ]
        same_weekday = [
            trips for day, trips in by_day.items() if day.weekday() == weekday
        ]
        return (
            median(same_weekday or same_type) / sum(same_type)
            if any(same_type)
            else 0.0
        )

    return [trips / max(sum(by_slot), 1) for trips in by_slot], [
        get_day_share(weekday) for weekday in range(7)
    ]
