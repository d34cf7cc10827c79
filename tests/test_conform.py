from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.operators.conform import (
    conform,
    cast_columns,
    try_conform,
    try_cast_columns,
)
from farehouse.sources.feeds import TRIP_FILE_SCHEMA
from farehouse.tables import BRONZE_TRIPS
from tests.builders import make_df, make_trip
from tests.comparing import rows, session_setting


def _check_rounding(spark, values: list[float], scale: int) -> None:
    def compute_expected(value: float) -> tuple:
        if math.isnan(value) or abs(value) > 1e13:
            return None, math.isnan(value)
        rounded = Decimal(repr(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return (rounded, True) if abs(rounded) < 10 ** (12 - scale) else (None, False)

    input_df = make_df(
        spark, enumerate(values), {"number": "bigint", "value": "double"}
    )
    actual = rows(try_cast_columns(input_df, {"value": f"decimal(12,{scale})"}))
    assert actual == [(i, *compute_expected(value)) for i, value in enumerate(values)]


@pytest.mark.parametrize("scale", [2, 3])
def test_ties_and_adjacent_doubles_round_half_up_from_repr(spark, scale):
    rng = random.Random(scale)
    half_steps = [
        *range(2000),
        *(rng.randrange(2 * 10**digits) for digits in range(4, 13) for _ in range(300)),
    ]
    ties = [
        step / (2 * 10**scale) for step in (*half_steps, 2 * 10**12 - 1, 2 * 10**12)
    ]
    boundary_values = [
        value
        for tie in ties
        for value in (tie, math.nextafter(tie, 0), math.nextafter(tie, math.inf))
    ]
    _check_rounding(
        spark, boundary_values + [-value for value in boundary_values], scale
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.floats() | st.floats(-1e10, 1e10), min_size=100, max_size=200))
def test_arbitrary_doubles_round_half_up_from_repr(spark, values):
    _check_rounding(spark, values, 2)


def test_invalid_utf8_replacement_matches_python(spark):
    # Synthetic byte strings, most of them deliberately invalid UTF-8.
    rng = random.Random(0)
    fragments = b"N \xc3 \x91 \xe2\x82 \xac \xf0\x9f \x9a\x95 \xff \xc0 \xed\xa0 \xf4\x90".split()
    flags = [b"".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2000)]
    decoded_df = cast_columns(
        make_df(spark, enumerate(flags), {"number": "bigint", "flag": "binary"}),
        {"flag": "string"},
    )
    assert rows(decoded_df) == [
        (i, flag.decode("utf-8", "replace")) for i, flag in enumerate(flags)
    ]


def test_integer_cast_accepts_only_whole_numbers_in_range(spark):
    values = [
        2.0,
        -0.0,
        float("nan"),
        None,
        2.0**31 - 1,
        -(2.0**31),
        1.5,
        2.0**31,
        float("inf"),
    ]
    cast_df = try_cast_columns(
        make_df(spark, enumerate(values), {"number": "bigint", "value": "double"}),
        {"value": "int"},
    )
    assert [row[1:] for row in rows(cast_df)] == [
        *((value, True) for value in (2, 0, None, None, 2**31 - 1, -(2**31))),
        *[(None, False)] * 3,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "fault",
    [
        {"passenger_count": 1.5},
        {"payment_type": 2**31},
        {"fare_amount": 1e10},
        {"extra": float("-inf")},
    ],
)
def test_uncastable_row_fails_regardless_of_ansi_mode(spark, fault, ansi):
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        trips = make_df(spark, [make_trip(), make_trip(**fault)])
        assert rows(try_conform(trips, BRONZE_TRIPS.columns), "loadable") == [
            (False,),
            (True,),
        ]
        with pytest.raises(Exception, match="does not fit|overflow"):
            conform(trips, BRONZE_TRIPS.columns).collect()


def test_columns_are_resolved_by_position(spark):
    misnamed_df = make_df(spark, [make_trip(route=(3, 4))]).toDF(
        *reversed(TRIP_FILE_SCHEMA)
    )
    conformed_df = conform(misnamed_df, BRONZE_TRIPS.columns)
    assert conformed_df.dtypes == list(BRONZE_TRIPS.columns.items())
    assert rows(conformed_df, "pu_location_id", "do_location_id", "total_amount") == [
        (3, 4, Decimal("13.00"))
    ]


def test_rejects_column_count_mismatch(spark):
    with pytest.raises(ValueError, match="Expected 20 columns but found 19"):
        conform(make_df(spark, [make_trip()]).drop("extra"), BRONZE_TRIPS.columns)
