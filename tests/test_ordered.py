from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

from farehouse.operators.ordered import exact_quantiles, with_lag
from tests.builders import make_df
from tests.comparing import rows


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(0)
    groups = {
        size: rng.choices([*range(-5, 60), 7, 7, 7], k=size)
        for size in (1, 2, 10, 20, 21, 100, 300)
    }
    groups[None] = [1, 2]
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": 0.07, "median": 0.5, "high": 0.95, "top": 1.0}

    result = exact_quantiles(
        make_df(spark, records, {"key": "bigint", "value": "bigint"}),
        ["key"],
        "value",
        **probabilities,
    )
    for key, size, *quantiles in rows(result):
        sorted_values = sorted(groups.pop(key))
        assert size == len(sorted_values)
        assert quantiles == [
            sorted_values[math.ceil(Fraction(str(probability)) * size) - 1]
            for probability in probabilities.values()
        ]
    assert not groups


def test_lag_crosses_block_boundaries(spark):
    rng = random.Random(0)
    records = [
        (rng.randrange(3), rng.randrange(30), order, rng.choice([None, order, order]))
        for order in range(200)
    ]
    schema = dict.fromkeys(["key", "block", "place", "value"], "bigint")
    result = with_lag(
        make_df(spark, records, schema),
        ["key"],
        ["block"],
        "place",
        "value",
        "previous",
    )

    expected = []
    previous_by_key = defaultdict(lambda: None)
    for key, block, order, value in sorted(records):
        expected.append((key, block, order, value, previous_by_key[key]))
        previous_by_key[key] = value
    assert rows(result) == expected
