from __future__ import annotations

import math
from collections import Counter

import pytest

from farehouse.operators import sampling
from farehouse.operators.sampling import stratified_sample
from farehouse.queries.inputs import Inputs
from farehouse.queries.reports import sample_trips_by_day
from tests.builders import make_df
from tests.comparing import rows

SCHEMA = {"day": "bigint", "value": "bigint"}


def test_sample_has_exact_stratum_sizes_and_is_independent_of_row_order(spark):
    stratum_sizes = {None: 11, 1: 1, 2: 10, 3: 30, 4: 20_001}
    records = [
        (day, value) for day, size in stratum_sizes.items() for value in range(size)
    ]
    sample = rows(stratified_sample(make_df(spark, records, SCHEMA), "day", 0.1))

    assert Counter(day for day, _ in sample) == {None: 2, 1: 1, 2: 1, 3: 3, 4: 2001}
    assert len(set(sample)) == len(sample) and set(sample) < set(records)
    assert (
        rows(
            stratified_sample(
                make_df(spark, records[::-1], SCHEMA).repartition(5), "day", 0.1
            )
        )
        == sample
    )
    assert (
        rows(stratified_sample(make_df(spark, records, SCHEMA), "day", 0.1, seed=1))
        != sample
    )


def test_duplicate_rows_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_PIECE", 999)
    records = [(1, None)] * 10_000 + [(1, value) for value in range(10_000)] * 2
    sample_counts = Counter(
        value
        for _, value in rows(
            stratified_sample(make_df(spark, records, SCHEMA), "day", 0.1)
        )
    )
    assert sample_counts.total() == 3000
    assert sample_counts.pop(None) == pytest.approx(1000, abs=100)
    assert list(sample_counts.values()).count(2) == pytest.approx(100, abs=40)

    full_sample = stratified_sample(make_df(spark, records, SCHEMA), "day", 1)
    assert Counter(rows(full_sample)) == Counter(records)


def test_ten_percent_sample_is_representative_of_population(spark, data_root):
    folder = str(data_root / "sf0.01")
    sample = sample_trips_by_day(spark, folder).collect()
    population = Inputs(spark, folder).bronze_trips().collect()

    assert not Counter(tuple(row)[1:] for row in sample) - Counter(
        map(tuple, population)
    )
    daily_counts = Counter(row.tpep_pickup_datetime.date() for row in population)
    assert Counter(row.pickup_date for row in sample) == {
        day: -(-size // 10) for day, size in daily_counts.items()
    }
    for get_feature in (
        lambda row: row.tpep_pickup_datetime.hour,
        lambda row: row.pu_location_id,
    ):
        sample_counts, population_counts = Counter(map(get_feature, sample)), Counter(
            map(get_feature, population)
        )
        max_deviation = max(
            abs(
                sample_counts[value] / len(sample)
                - population_counts[value] / len(population)
            )
            for value in population_counts
        )
        assert max_deviation <= 2.5 / math.sqrt(len(sample))
