"""Tests for the tables that the cleaning and validation jobs write alongside their reports."""

from tests.support.rows import assert_same_rows, read_parquet_rows, write_tables
from weirworks.plans.quality.contents import validate_barriers
from weirworks.plans.tidy.countries import harmonize_countries
from weirworks.plans.tidy.register import tidy_register
from weirworks.plans.tidy.rules import sentinel_to_null_except


def columns(rows: list[dict], *names: str) -> list[tuple]:
    return [tuple(row[name] for name in names) for row in rows]


def test_replaces_exact_sentinels_with_null_except_in_exempt_columns(spark, tmp_path):
    dams = [
        {"dam_id": 1, "dam_name": "-99", "cap_mcm": -99.0},
        {"dam_id": 2, "dam_name": " -99", "cap_mcm": -99.5},
    ]
    data_dir = write_tables(
        tmp_path,
        barriers=dams,
        basins=[{"hybas_id": 1, "ele_mt_sav": -99, "tmp_dc_syr": -99}],
    )
    sentinel_to_null_except(spark, data_dir, f"{tmp_path}/out")
    cleaned = columns(
        read_parquet_rows(tmp_path / "out/barriers"), "dam_id", "dam_name", "cap_mcm"
    )
    assert_same_rows(cleaned, [(1, None, None), (2, " -99", -99.5)])
    assert columns(
        read_parquet_rows(tmp_path / "out/basins"), "ele_mt_sav", "tmp_dc_syr"
    ) == [(-99, None)]


def test_accepts_valid_dams_with_all_columns_and_quarantines_invalid_dams(
    spark, tmp_path
):
    valid_dam = {
        "dam_id": 1,
        "dam_name": "Alder",
        "hyriv_id": 7,
        "hybas_l12": 8,
        "year_dam": -99,
        "shape": b"\x01",
    }
    dams = [
        valid_dam,
        valid_dam | {"dam_id": 2, "hyriv_id": 9},
        valid_dam | {"dam_id": 3, "cap_mcm": -1.0},
    ]
    data_dir = write_tables(
        tmp_path,
        barriers=dams,
        reaches=[{"objectid": 1, "reach_id": 7}],
        basins=[{"hybas_id": 8}],
    )
    validate_barriers(spark, data_dir, data_dir)
    assert columns(
        read_parquet_rows(tmp_path / "dams/verdict=accepted"), *valid_dam
    ) == [(1, "Alder", 7, 8, None, b"\x01")]
    quarantined = columns(
        read_parquet_rows(tmp_path / "dams/verdict=quarantined"),
        "dam_id",
        "broken_rules",
    )
    assert_same_rows(quarantined, [(2, ["unknown_reach"]), (3, ["negative_measure"])])


def test_reports_non_empty_register_cells_that_fail_to_parse(spark, tmp_path):
    entries = [
        {
            "row_id": 1,
            "year_built": "c. 1990",
            "dam_height": "12 m",
            "capacity": "unknown",
            "last_update": " ",
        },
        {
            "row_id": 2,
            "year_built": "-99",
            "dam_height": "-99 m",
            "last_update": "31/02/2020",
        },
    ]
    tidy_register(spark, write_tables(tmp_path, register_rows=entries), str(tmp_path))
    expected = [
        (1, "year_built", "c. 1990"),
        (1, "capacity", "unknown"),
        (2, "last_update", "31/02/2020"),
    ]
    assert_same_rows(read_parquet_rows(tmp_path / "unreadable_cells"), expected)


def test_maps_country_aliases_to_most_frequent_spelling(spark, tmp_path):
    names = ["Turkey", "Turkey", "Türkiye", "TURKIYE ", "Velavia"]
    data_dir = write_tables(
        tmp_path,
        barriers=[{"dam_id": n, "country": name} for n, name in enumerate(names)],
    )
    expected = [
        ("Turkey", "Turkey", 2),
        ("Türkiye", "Turkey", 1),
        ("TURKIYE ", "Turkey", 1),
        ("Velavia", "Velavia", 1),
    ]
    assert_same_rows(harmonize_countries(spark, data_dir), expected)
    custom_alias_df = harmonize_countries(spark, data_dir, {"velavia": "Turkey"})
    assert_same_rows(
        custom_alias_df.filter("standard_country = 'Turkey'").select("country"),
        [("Turkey",), ("Velavia",)],
    )
