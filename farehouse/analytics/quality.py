"""Reports on trip data quality issues, their sources and their revenue impact."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from farehouse.functions.clock import seconds_between
from farehouse.functions.money import TOTAL_TYPE, money_sum, percentage, round_money
from farehouse.functions.rows import quoted
from farehouse.operators import rules
from farehouse.operators.checks import union_all
from farehouse.operators.marts import percent_of_total
from farehouse.operators.silver import SILVER_COLUMN_MAPPING, unpack_quarantine
from farehouse.operators.totals import aggregate_totals
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.sources.scratch import materialize
from farehouse.tables import BRONZE_AMOUNT_COLUMNS

# Natural key of a ride: trip records that match on these Silver columns describe the same ride.
RIDE_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocation_id",
    "dolocation_id",
)

_PICKUP_DATE = "to_date(tpep_pickup_datetime) AS pickup_date"


def reconcile_row_counts(
    source: DataFrame, bronze: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile source and Bronze row counts per pickup date, with counts of clean, quarantined and dropped rows."""
    source_rows = source.selectExpr(_PICKUP_DATE, "false AS loaded")
    bronze_rows = bronze.select(
        F.expr(_PICKUP_DATE),
        F.expr("true AS loaded"),
        rules.is_rejected(period).alias("rejected"),
    )
    return (
        source_rows.unionByName(bronze_rows, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(
            F.expr("count_if(NOT loaded) AS source_rows"),
            F.expr("count_if(loaded) AS bronze_rows"),
            F.expr("count_if(NOT loaded) = count_if(loaded) AS counts_match"),
            F.expr("count_if(NOT rejected) AS clean_rows"),
            F.expr("count_if(rejected) AS quarantined_rows"),
            F.expr("count_if(loaded AND rejected IS NULL) AS dropped_rows"),
        )
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Summarize rejected trips and amounts by vendor, issue and severity, using only the quarantined JSON records."""
    return (
        unpack_quarantine(quarantine, ["vendor_id", "total_amount"])
        .groupBy("vendor_id", "issue_type", "severity")
        .agg(
            F.count("*").alias("rejected_trips"),
            money_sum("total_amount").alias("total_amount"),
        )
        .withColumn(
            "percentage_of_vendor", percent_of_total("rejected_trips", "vendor_id")
        )
    )


def dropped_trip_summary(
    bronze: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Summarize trips excluded from both Silver and quarantine by vendor, payment type and missing measures."""
    missing_fields_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in rules.REQUIRED_MEASURES
    )
    return (
        bronze.filter(rules.is_dropped(period))
        .groupBy(
            "vendor_id",
            "payment_type",
            F.expr(f"concat_ws(',', {missing_fields_sql}) AS missing_fields"),
        )
        .agg(
            F.count("*").alias("dropped_trips"),
            money_sum("total_amount").alias("lost_revenue"),
        )
    )


def rule_overlap(bronze: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Count rejected trips by their full set of violated rules. The quarantine records only the first violation."""
    return (
        bronze.filter(rules.is_rejected(period))
        .groupBy(
            F.concat_ws("|", *rules.rule_violation_columns(period)).alias(
                "broken_rules"
            )
        )
        .agg(F.count("*").alias("rejected_trips"))
        .selectExpr(
            "broken_rules",
            "size(split(broken_rules, '[|]')) AS rule_count",
            "rejected_trips",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of any DataFrame: null count, exact distinct count, and numeric or timestamp min and max.

    Columns of the same data type are unpivoted and their values counted together. Each column is read once, and only
    each task's distinct values are shuffled.
    """
    columns_by_type: dict[DataType, list[str]] = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)

    def count_values(data_type: DataType, columns: list[str]) -> DataFrame:
        number_expr, time_expr = (
            "value" if isinstance(data_type, type_class) else "NULL"
            for type_class in (NumericType, TimestampNTZType)
        )
        return (
            df.unpivot([], [quoted(name) for name in columns], "column_name", "value")
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("copies"))
            .selectExpr(
                "column_name",
                "copies",
                "value IS NULL AS missing",
                f"CAST({number_expr} AS decimal(22,3)) AS number",
                f"CAST({time_expr} AS timestamp_ntz) AS time",
            )
        )

    # Add a zero-count row per column so that every column appears in the result even when the input is empty.
    placeholders = df.sparkSession.sql("SELECT 0L AS copies, true AS missing")
    placeholders = placeholders.withColumn("column_name", F.explode(F.lit(df.columns)))
    return (
        union_all(
            count_values(data_type, columns)
            for data_type, columns in columns_by_type.items()
        )
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(copies) AS total_rows"),
            F.expr("sum(if(missing, copies, 0)) AS null_rows"),
            F.expr("count_if(NOT missing) AS distinct_values"),
            F.expr("min(number) AS min_number"),
            F.expr("max(number) AS max_number"),
            F.expr("min(time) AS min_time"),
            F.expr("max(time) AS max_time"),
        )
    )


def duplicate_rides(trips: DataFrame) -> DataFrame:
    """Find duplicate rides in Silver and the surplus revenue from all but each ride's highest-priced record.

    One aggregation resolves nearly all rides. Only those with over two records and differing totals need a second pass.
    """
    duplicates = materialize(
        trips.groupBy(*RIDE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("total_amount").alias("low"),
            F.max("total_amount").alias("high"),
        )
        .filter("copies > 1")
    )
    needs_second_pass = F.expr("copies > 2 AND low < high")
    first_pass = duplicates.filter(~needs_second_pass).selectExpr(
        *RIDE_KEY,
        "copies",
        "if(low < high, 2L, 1L) AS distinct_totals",
        "low * (copies - 1) AS surplus_revenue",
    )
    second_pass = (
        _filter_trips_by_ride_hash(trips, duplicates.filter(needs_second_pass))
        .groupBy(*RIDE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("total_amount").alias("distinct_totals"),
            (money_sum("total_amount") - F.max("total_amount")).alias(
                "surplus_revenue"
            ),
        )
        .filter("copies > 2 AND distinct_totals > 1")
    )
    return first_pass.unionByName(second_pass).withColumn(
        "surplus_revenue", round_money("surplus_revenue", TOTAL_TYPE)
    )


def _filter_trips_by_ride_hash(trips: DataFrame, rides: DataFrame) -> DataFrame:
    """Semi-join `trips` to `rides` on the ride key hash. Hash collisions may also match trips from other rides."""
    ride_hash = F.xxhash64(*RIDE_KEY).alias("ride_hash")
    return trips.select("*", ride_hash).join(
        materialize(rides.select(ride_hash)), "ride_hash", "left_semi"
    )


def match_reversals(bronze: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Match each refund (a trip with a negative total) to at most one clean charge for the same ride and amount.

    Refunds and charges are counted in one pass. The smaller count is the number of matches, so no join is needed.
    """
    return (
        bronze.filter(F.expr("total_amount < 0") | rules.is_clean(period))
        .withColumnsRenamed(SILVER_COLUMN_MAPPING)
        .groupBy(*RIDE_KEY, F.abs("total_amount").alias("amount"))
        .agg(
            F.expr("count_if(total_amount < 0) AS reversals"),
            F.expr("count_if(total_amount > 0) AS charges"),
        )
        .filter("reversals > 0")
        .withColumn("matched_pairs", F.least("reversals", "charges"))
        .withColumn(
            "reversed_revenue", round_money("matched_pairs * amount", TOTAL_TYPE)
        )
    )


def revenue_bridge(bronze: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Reconcile Bronze amounts to mart revenue and then to net revenue, per pickup date.

    `mart_revenue` is `bronze_amount` minus `quarantined_amount` and `dropped_amount`. `net_revenue` is `mart_revenue`
    minus `reversed_revenue` (refunded charges) and `duplicate_revenue` (all but the highest remaining charge for each
    ride). A refunded duplicate is deducted only once.

    One aggregation resolves rides with a single amount. Only the few remaining rides are regrouped by amount.
    """
    trips = bronze.select(
        "*", rules.is_rejected(period).alias("rejected")
    ).withColumnsRenamed(SILVER_COLUMN_MAPPING)
    abs_amount = F.abs("total_amount")
    pickup_date = F.to_date("pickup_datetime").alias("pickup_date")
    outcome_conditions = {
        "quarantined_amount": "rejected",
        "dropped_amount": "rejected IS NULL",
        "mart_revenue": "NOT rejected",
    }
    outcome_totals = trips.groupBy(pickup_date).agg(
        *(
            money_sum(f"if({condition}, total_amount, 0)").alias(name)
            for name, condition in outcome_conditions.items()
        )
    )

    transactions = trips.filter("total_amount < 0 OR NOT rejected")
    count_exprs = F.expr("count_if(total_amount >= 0) AS charges"), F.expr(
        "count_if(total_amount < 0) AS refunds"
    )
    reversed_revenue = money_sum("amount * least(refunds, charges)").alias(
        "reversed_revenue"
    )
    unrefunded_amount = "if(charges > refunds, amount, 0)"
    # Aggregate single-amount rides by day. Rides with multiple amounts keep one row each for the second pass.
    first_pass = materialize(
        transactions.groupBy(*RIDE_KEY)
        .agg(
            *count_exprs,
            F.min(abs_amount).alias("amount"),
            F.max(abs_amount).alias("highest"),
        )
        .groupBy(
            pickup_date,
            F.when(F.expr("amount < highest"), F.struct(*RIDE_KEY)).alias("mixed"),
        )
        .agg(reversed_revenue, money_sum(unrefunded_amount).alias("net_revenue"))
    )
    second_pass = (
        _filter_trips_by_ride_hash(
            transactions, first_pass.filter("mixed IS NOT NULL").select("mixed.*")
        )
        .groupBy(*RIDE_KEY, abs_amount.alias("amount"))
        .agg(*count_exprs)
        .groupBy(pickup_date, *RIDE_KEY)
        .agg(
            reversed_revenue,
            F.expr(f"max({unrefunded_amount}) AS net_revenue"),
            F.count("*").alias("amounts"),
        )
        .filter("amounts > 1")
    )
    return (
        outcome_totals.unionByName(
            first_pass.filter("mixed IS NULL"), allowMissingColumns=True
        )
        .unionByName(second_pass, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(
            *(
                money_sum(name).alias(name)
                for name in (*outcome_conditions, "reversed_revenue", "net_revenue")
            )
        )
        .select(
            "pickup_date",
            round_money(" + ".join(outcome_conditions), TOTAL_TYPE).alias(
                "bronze_amount"
            ),
            *outcome_conditions,
            "reversed_revenue",
            round_money(
                "mart_revenue - reversed_revenue - net_revenue", TOTAL_TYPE
            ).alias("duplicate_revenue"),
            "net_revenue",
        )
    )


def reconcile_fare_totals(
    bronze: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile billed totals with itemized charges per vendor and day. Uses Bronze, as Silver omits one charge."""
    charge_sum_expr = " + ".join(
        f"coalesce({name}, 0)"
        for name in BRONZE_AMOUNT_COLUMNS
        if name != "total_amount"
    )
    return (
        bronze.filter(rules.is_clean(period))
        .selectExpr(
            "vendor_id",
            _PICKUP_DATE,
            f"CAST(total_amount - ({charge_sum_expr}) AS decimal(14,2)) AS gap",
        )
        .groupBy("vendor_id", "pickup_date")
        .agg(
            F.expr("count(1) AS total_trips"),
            F.expr("count_if(gap > 0) AS over_billed"),
            F.expr("count_if(gap < 0) AS under_billed"),
            money_sum("gap").alias("net_gap"),
            round_money("max(abs(gap))", TOTAL_TYPE).alias("largest_gap"),
        )
    )


def feed_gaps(trips: DataFrame, min_gap_minutes: int = 60) -> DataFrame:
    """Find gaps of at least `min_gap_minutes` between each vendor's consecutive pickups.

    Pickups are grouped into time buckets of that length. A qualifying gap cannot fit inside one bucket, so only each
    bucket's first and last pickup need sorting, even when the data is heavily skewed towards one vendor.
    """
    gap_interval = f"INTERVAL '{min_gap_minutes}' MINUTE"
    time_bucket = F.expr(
        f"(pickup_datetime - TIMESTAMP_NTZ '0001-01-01 00:00:00') div {gap_interval} AS slot"
    )
    return (
        trips.filter("vendor_id IS NOT NULL")
        .groupBy("vendor_id", time_bucket)
        .agg(
            F.min("pickup_datetime").alias("gap_end"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
        .withColumn(
            "gap_start",
            F.lag("last_pickup").over(Window.partitionBy("vendor_id").orderBy("slot")),
        )
        .filter(f"gap_end - gap_start >= {gap_interval}")
        .select(
            "vendor_id",
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        )
    )


def arrival_lag(late_trips: DataFrame) -> DataFrame:
    """Summarize each vendor's ingestion lag in days since pickup. Expects clean trips with a `received_at` column."""
    vendor_window = Window.partitionBy("vendor_id")
    cumulative_pct = percentage(
        F.sum("trips").over(vendor_window.orderBy("lag_days")),
        F.sum("trips").over(vendor_window),
    )
    trips_with_lag = late_trips.withColumn(
        "lag_days", F.datediff(F.to_date("received_at"), "pickup_date")
    )
    return aggregate_totals(trips_with_lag, "vendor_id", "lag_days").select(
        "vendor_id",
        "lag_days",
        F.col("trips").alias("total_trips"),
        F.col("revenue").alias("total_revenue"),
        cumulative_pct.alias("cumulative_percentage"),
    )
