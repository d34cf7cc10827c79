from __future__ import annotations

from decimal import Decimal

import pytest

from farehouse.functions.money import money_sum
from farehouse.operators import marts
from farehouse.operators.joins import join_either_key
from farehouse.plans import layers
from farehouse.plans.business_report import publish_business_report
from farehouse.queries.expected_sql import with_shared_ctes
from farehouse.queries.layers import verify_warehouse
from farehouse.queries.marts import business_analytics_report
from farehouse.sources.catalog import register_views
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    DAILY_MART,
    HOURLY_MART,
    MARTS,
    PAYMENT_MART,
    ROUTE_MART,
    SILVER_TABLES,
    ZONE_MART,
)
from tests.builders import (
    SAMPLE_MONTH_TRIPS,
    make_bronze_df,
    make_clean_df,
    make_df,
    make_trip,
    zones,
)
from tests.comparing import assert_matches_sql, rows, session_setting, rows_as_strings

EXPECTED_MART_ROWS = {
    DAILY_MART: [
        "2026-01-05, 10, 130.00, 10.00, 2.00, 10.00, 1, 1",
        "2026-01-06, 10, 196.00, 18.50, 3.70, 18.50, 2, 1",
        "2026-01-07, 1, 31.00, 30.00, 9.00, 30.00, 1, 1",
    ],
    HOURLY_MART: ["8, 9.50, 10, 319.00", "23, 1.00, 1, 38.00"],
    ZONE_MART: [
        "1, North, Harbor, 12, 10, 168.00, 11.25, 1.75",
        "2, South, Market, East, 9, 10, 189.00, 20.00, 0.00",
        "3, Unknown, Outskirts, 0, 1, 0.00, 0.00, 0.00",
        "4, West, Unknown, 0, 0, 0.00, 0.00, 0.00",
    ],
    PAYMENT_MART: [
        "Cash, 9, 189.00, 0.00, 42.86",
        "Credit Card, 11, 161.00, 1.82, 52.38",
        "Other, 1, 7.00, 1.00, 4.76",
    ],
    ROUTE_MART: ["1, 2, 10, 10.00, 10.00"],
}


@pytest.fixture(scope="module")
def built(spark) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    layers.build_silver_and_gold(
        warehouse,
        trips=make_bronze_df(spark, [*SAMPLE_MONTH_TRIPS, make_trip(minutes=0)]),
        zones=zones(spark),
    )
    return warehouse


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_stored_mart_matches_expected_rows(built, mart):
    assert (
        rows_as_strings(built.read(mart), *mart.data_columns)
        == EXPECTED_MART_ROWS[mart]
    )


@pytest.mark.parametrize("layer", [SILVER_TABLES, MARTS], ids=["silver", "gold"])
def test_layer_tables_share_updated_at_timestamp(built, layer):
    timestamps = {
        updated_at
        for table in layer
        for (updated_at,) in rows(built.read(table), "updated_at")
    }
    assert len(timestamps) == 1 and None not in timestamps


def test_business_report(spark, built, caplog):
    with caplog.at_level("INFO", "farehouse"):
        report = rows_as_strings(publish_business_report(built, top=2))
    assert {
        "total_trips, 1, None, 21.00",
        "total_revenue, 1, None, 357.00",
        "revenue_per_trip, 1, None, 17.00",
        "trips_per_weekday, 1, None, 7.00",
        "trips_per_weekend_day, 1, None, None",
        "days_by_revenue, 1, 2026-01-06, 196.00",
        "hours_by_mean_trips, 1, 08:00, 9.50",
        "boroughs_by_revenue, 1, South, 189.00",
        "boroughs_by_revenue, 2, North, 168.00",
        "zones_by_cab_shortage, 1, Harbor (1), 2.00",
        "payments_by_trip_share, 1, Credit Card, 52.38",
        "routes_by_fare_per_minute, 1, Harbor (1) to Market, East (2), 1.00",
    } <= set(report)
    assert not any(", 3, " in line for line in report)
    assert "total_revenue: 357.00" in caplog.text
    register_views(built, ["report.daily_performance"])
    assert (
        rows_as_strings(
            spark.table("report.daily_performance"), "day_name", "revenue_per_trip"
        )[0]
        == "Monday, 13.00"
    )


def test_sample_data_key_metrics_match_reference_sql(spark, data_root):
    report = business_analytics_report(spark, str(data_root / "sf0.001"))
    reference_sql = """
        SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY value DESC, subject)::INTEGER AS place,
            subject, value::DECIMAL(20, 2) AS value
        FROM (SELECT 'total_trips' AS metric, NULL AS subject, count(*) AS value FROM clean
            UNION ALL SELECT 'total_revenue', NULL, sum(total_amount) FROM clean
            UNION ALL SELECT 'days_by_trips', pickup_date::VARCHAR, count(*) FROM clean GROUP BY ALL
            UNION ALL SELECT 'boroughs_by_revenue', borough, sum(total_amount)
                FROM clean JOIN zones ON pulocation_id = location_id GROUP BY ALL)
        QUALIFY place <= 5"""
    key_metrics = report.filter(
        "metric IN ('total_trips', 'total_revenue', 'days_by_trips', 'boroughs_by_revenue')"
    )
    assert_matches_sql(
        key_metrics, data_root / "sf0.001", with_shared_ctes(reference_sql)
    )


def test_sample_data_warehouse_passes_all_validation_checks(spark, data_root):
    result = verify_warehouse(spark, str(data_root / "sf0.001"))
    assert rows(result, "violations", "passed") == [(0, True)] * 52


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sum_raises_on_overflow(spark, ansi):
    def sum_amounts(row_count: int) -> list[tuple]:
        return rows(
            spark.range(row_count).agg(money_sum("CAST(id + 4E16BD AS decimal(20,2))"))
        )

    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        assert sum_amounts(2) == [(8 * 10**16 + 1,)]
        with pytest.raises(Exception, match="(?i)overflow"):
            sum_amounts(3)


def test_mean_is_rounded_only_once(spark):
    """The mean is 0.00499975. Intermediate rounding to six decimal places would yield 0.01."""
    trips = make_clean_df(
        spark, [make_trip(fare_amount=100.0)] + [make_trip(fare_amount=0.0)] * 20_000
    )
    assert rows(marts.route_summary(trips), "avg_fare") == [(0,)]


def test_negative_mean_rounds_half_away_from_zero(spark):
    trips = make_clean_df(
        spark,
        [
            make_trip(tip_amount=-0.01),
            make_trip(tip_amount=0.0),
            make_trip(tip_amount=None),
        ],
    )
    assert rows(marts.payment_summary(trips), "avg_tip") == [(Decimal("-0.01"),)]


def test_join_either_key_matches_or_condition_join(spark):
    dimension = make_df(spark, [(1,), (2,), (3,)], {"id": "bigint"})
    facts = make_df(
        spark,
        [(1, 1), (1, 2), (1, 2), (None, 2), (9, None), (None, None)],
        {"a": "bigint", "b": "bigint"},
    )
    expected = dimension.join(
        facts, (facts.a == dimension.id) | (facts.b == dimension.id), "left"
    )
    assert rows(join_either_key(dimension, facts, "id", ["a", "b"])) == rows(expected)
