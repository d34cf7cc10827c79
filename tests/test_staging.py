from __future__ import annotations

import random

import pytest

from farehouse.operators.staging import fill_unknown, snake_case, normalize_trips
from farehouse.plans import layers
from farehouse.sources.files import MISSING_TOKENS, save, scan_csv, scan_parquet
from tests.builders import ZONES, make_df, write_raw_folder, make_trip, write
from tests.comparing import rows


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ("LocationID", "location_id"),
        ("PULocationID", "pulocation_id"),
        ("Airport_fee", "airport_fee"),
        ("tripDistance2Go", "trip_distance2_go"),
        ("zone9ID", "zone9_id"),
        ("UUID", "uu_id"),
        ("ID", "id"),
        ("zone_ID", "zone_id"),
        ("ÉID", "éid"),
        ("myIDCard", "my_idcard"),
        ("a__B", "a_b"),
        ("Service Zone", "service zone"),
    ],
)
def test_snake_case(header, expected):
    assert snake_case(header) == expected


def test_normalize_trips_handles_special_characters_in_column_names(spark):
    normalized = normalize_trips(
        make_df(
            spark,
            [(float("nan"), 1), (0.5, 2)],
            {"a.B c": "double", "tick`Mark": "bigint"},
        )
    )
    assert normalized.dtypes == [("a.b c", "double"), ("tick`mark", "bigint")]
    assert rows(normalized) == [(None, 1), (0.5, 2)]


def test_fill_unknown_skips_absent_columns(spark):
    filled = fill_unknown(
        make_df(spark, [(None, None)], {"zone": "string", "note": "string"})
    )
    assert rows(filled) == [("Unknown", None)]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    cells = [
        " a ",
        'say "hi"',
        '""',
        "a,b",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "東é🚕",
        "007",
        " ",
    ]
    # Fuzz the CSV parser with random combinations of special characters.
    rng = random.Random(0)
    cells += [
        "".join(rng.choices('a ,"\\\n\r\t#\0\ufeff\u2028', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    path = str(tmp_path / "cells.csv")
    save(
        make_df(
            spark,
            [(cell, cell) for cell in cells],
            {"first": "string", "last": "string"},
        ),
        path,
    )
    assert rows(scan_csv(spark, path)) == sorted((cell, cell) for cell in cells)


def test_csv_missing_tokens_must_match_exactly(spark, tmp_path):
    near_matches = [" NA", "n.a.", "Null", "NONE"]
    path = tmp_path / "cells.csv"
    path.write_bytes(
        "".join(
            f"1,{cell}\r\n" for cell in ["cell", *MISSING_TOKENS, *near_matches]
        ).encode()
    )
    result = [cell for (cell,) in rows(scan_csv(spark, str(path)), "cell")]
    assert result == [None] * len(MISSING_TOKENS) + sorted(near_matches)


def test_csv_type_inference_ignores_missing_tokens(spark, tmp_path):
    path = tmp_path / "cells.csv"
    path.write_text("whole,fraction,text,empty\n1,1,1,\nN/A,2.5,x,NA\n")
    inferred = scan_csv(spark, str(path), infer_types=True)
    assert inferred.dtypes == [
        ("whole", "bigint"),
        ("fraction", "double"),
        ("text", "string"),
        ("empty", "string"),
    ]
    assert rows(inferred) == [(None, 2.5, "x", None), (1, 1.0, "1", None)]


@pytest.mark.parametrize("scan", [scan_csv, scan_parquet])
def test_scan_rejects_missing_and_zero_byte_files(spark, tmp_path, scan):
    with pytest.raises(FileNotFoundError):
        scan(spark, str(tmp_path / "file"))
    (tmp_path / "file").touch()
    with pytest.raises(ValueError, match="no content"):
        scan(spark, str(tmp_path / "file"))


def test_staging_rejects_unsupported_file_extension(spark, warehouse):
    with pytest.raises(ValueError, match="suffix"):
        warehouse.stage(make_df(spark, [make_trip()]), "trips.json")


def test_restaging_overwrites_staged_files(warehouse, tmp_path):
    raw_dir = write_raw_folder(tmp_path / "raw")
    layers.stage_inputs(
        warehouse, f"{raw_dir}/raw_trips.parquet", f"{raw_dir}/raw_zones.csv"
    )
    layers.stage_inputs(warehouse, write(tmp_path / "next.parquet", [make_trip()] * 2))
    assert layers.read_staged_trips(warehouse).count() == 2
    assert rows(layers.read_staged_zones(warehouse)) == [
        (str(location_id), *attributes) for location_id, *attributes in ZONES
    ]
    assert len(warehouse.unused_folders()) == 1
