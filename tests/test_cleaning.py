"""Tests for column name normalization, missing value handling, and parsing numbers and dates from free text."""

import math
from datetime import date

import pytest

from tests.support.rows import assert_same_rows, write_tables
from weirworks.functions import text
from weirworks.functions.names import normalize_name, snake_name, deduplicate_names
from weirworks.operators import cleaning
from weirworks.operators.frames import create_small_df
from weirworks.plans.deliveries.planned_files import clean_names_snake


@pytest.mark.parametrize(
    ("raw", "simple", "snake"),
    [
        ("DAM_NAME", "dam_name", "dam_name"),
        (" Dam  Name", "_dam__name", "dam_name"),
        ("Capacity (MW)", "capacity_(mw)", "capacity_mw"),
        ("RiverName", "rivername", "river_name"),
        ("GPSPoint", "gpspoint", "gps_point"),
        ("2020 Flow", "2020_flow", "x2020_flow"),
        ("DébitÉté", "débitété", "debit_ete"),
        ("% Built", "%_built", "percent_built"),
        ("Owner's Unit#", "owner's_unit#", "owners_unit_number"),
        ("", "", "x"),
    ],
)
def test_name_normalization_is_correct_and_idempotent(raw, simple, snake):
    assert (normalize_name(raw), snake_name(raw)) == (simple, snake)
    assert (normalize_name(simple), snake_name(snake)) == (simple, snake)


def test_duplicate_name_gets_first_unused_suffix():
    assert deduplicate_names(["a", "a_2", "a", "a", "a_2"]) == [
        "a",
        "a_2",
        "a_3",
        "a_4",
        "a_2_2",
    ]


def test_converts_csv_headers_to_snake_case(spark, tmp_path):
    files = [
        {"file_id": 1, "csv_text": '\n"A, b",a_b,,\r\n1,2,3,4'},
        {"file_id": 2, "csv_text": ""},
    ]
    expected = [
        (1, 1, "A, b", "a_b"),
        (1, 2, "a_b", "a_b_2"),
        (1, 3, "", "x"),
        (1, 4, "", "x_2"),
    ]
    assert_same_rows(
        clean_names_snake(spark, write_tables(tmp_path, planned_files=files)), expected
    )


def test_colliding_column_names_are_rejected_or_suffixed(spark):
    df = create_small_df(spark, [], "`A b` int, a_b int")
    assert cleaning.snake_case_columns(df).columns == ["a_b", "a_b_2"]
    assert cleaning.rename_columns(df, {"a_b": "c", "absent": "d"}).columns == [
        "A b",
        "c",
    ]
    with pytest.raises(ValueError, match="collide"):
        cleaning.clean_names(df)
    with pytest.raises(ValueError, match="collide"):
        cleaning.rename_columns(df, {"a_b": "a B"})


def test_only_exact_sentinels_become_null_regardless_of_column_name(spark):
    non_sentinel_rows = [
        (-990, -99.5, "-99.0", 0, b"", []),
        (2**60 + 1, 99.0, " -99", None, None, None),
    ]
    schema = "`res. id` bigint, `a``b` double, `${name}` string, elevation int, shape binary, list array<int>"
    missing_value_rows = [
        (-99, -99.0, "-99", -99, b"-99", [-99]),
        (1, math.nan, "", 1, b"", []),
    ]
    df = create_small_df(spark, missing_value_rows + non_sentinel_rows, schema)
    cleaned_df = cleaning.nan_to_null(cleaning.sentinel_to_null(df, keep=["elevation"]))
    assert cleaned_df.dtypes == df.dtypes
    assert_same_rows(
        cleaned_df,
        [
            (None, None, None, -99, b"-99", [-99]),
            (1, None, "", 1, b"", []),
            *non_sentinel_rows,
        ],
    )


def test_cast_to_string_preserves_nulls_unless_null_as_is_set(spark):
    df = create_small_df(spark, [(1990,), (None,)], "dam_name int")
    assert_same_rows(cleaning.cast_to_string(df, ["dam_name"]), [("1990",), (None,)])
    assert_same_rows(
        cleaning.cast_to_string(df, ["dam_name"], null_as="nan"), [("1990",), ("nan",)]
    )


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            text.first_number,
            {
                "1,250.5 Mcm": 1250.5,
                "-3m": -3.0,
                "12-16 m": 12.0,
                "c. .5": 0.5,
                "1e3": 1.0,
                "?": None,
            },
        ),
        (
            text.parse_decimal,
            {
                " -1.5e2 ": -150.0,
                "+3": 3.0,
                "1d": None,
                "NaN": None,
                "1e999": None,
                "1\n": None,
            },
        ),
        (
            text.parse_int,
            {
                "2030.0": 2030,
                "2030.5": None,
                "2147483647": 2147483647,
                "2147483648": None,
            },
        ),
        (
            text.parse_year,
            {
                "1990": 1990,
                "1990.0": 1990,
                "1990.00": None,
                "c. 1990": None,
                "١٩٩٠": None,
            },
        ),
        (
            text.parse_date,
            {
                " 03/02/2020": date(2020, 2, 3),
                "31/02/2020": None,
                "3/2/2020": None,
                "0000-01-01": None,
            },
        ),
        (
            text.folded_key,
            {"São Dravel": "saodravel", "İĞNE-2": "igne2", "-99": None, " - ": None},
        ),
    ],
)
def test_text_parsers(spark, read, cases):
    df = create_small_df(spark, [(case,) for case in (*cases, None)], "text string")
    assert_same_rows(
        df.withColumn("value", read("text")), [*cases.items(), (None, None)]
    )
