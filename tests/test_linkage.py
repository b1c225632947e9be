"""Tests for name matching against a brute-force reference, and for the inventory built from the matches."""

import unicodedata
from datetime import date
from itertools import product

from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    group_rows_by,
    read_raw_rows,
    read_parquet_rows,
    write_tables,
)
from tests.support.shapes import encode
from weirworks.plans.linkage.inventory import unified_dam_inventory
from weirworks.plans.linkage.matching import register_barrier_match


def key(text: str | None) -> str:
    decomposed = unicodedata.normalize(
        "NFD", "" if text in (None, "-99") else text
    ).lower()
    return "".join(char for char in decomposed if char.isalpha() or char.isdecimal())


def bounded_edit_distance(a: str, b: str) -> int | None:
    shorter, longer = sorted((a, b), key=len)
    if a == b or len(shorter) < 5:
        return 0 if a and a == b else None
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    return (
        1
        if any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
        else None
    )


def expected_links(data_dir: str) -> list[tuple]:
    dams = [
        (key(dam["country"]), key(dam["dam_name"]), dam["dam_id"])
        for dam in read_raw_rows(data_dir, "barriers")
    ]
    links = []
    for entry in read_raw_rows(data_dir, "register_rows"):
        country, name = key(entry["country"]), key(entry["dam_name"])
        candidates = [
            (bounded_edit_distance(name, dam_name), dam_id)
            for dam_country, dam_name, dam_id in dams
            if country and dam_country == country
        ]
        min_distance = min(
            (distance for distance, _ in candidates if distance is not None),
            default=None,
        )
        closest_ids = [
            dam_id
            for distance, dam_id in candidates
            if distance is not None and distance == min_distance
        ]
        links.append(
            (
                entry["row_id"],
                min(closest_ids, default=None),
                min_distance,
                len(closest_ids),
            )
        )
    return links


def test_register_barrier_match(spark, data_dir):
    assert_same_rows(register_barrier_match(spark, data_dir), expected_links(data_dir))


def test_names_with_repeated_letters_count_each_candidate_once(spark, tmp_path):
    names = [
        "".join(letters)
        for length in (4, 5, 6, 7)
        for letters in product("ab", repeat=length)
    ]
    names += ["c" * 60 + name for name in names]
    input_dir = write_tables(
        tmp_path,
        barriers=[
            {"dam_id": n, "dam_name": name, "country": "X"}
            for n, name in enumerate(names[::3] + names[::6])
        ],
        register_rows=[
            {"row_id": n, "dam_name": name, "country": "x"}
            for n, name in enumerate(names)
        ],
    )
    assert_same_rows(
        register_barrier_match(spark, input_dir), expected_links(input_dir)
    )


def test_inventory_merges_only_matching_records(spark, tmp_path):
    def make_barrier(dam_id: int, name: str, lon: float, **fields) -> dict:
        return {
            "dam_id": dam_id,
            "dam_name": name,
            "country": "Velavia",
            "shape": encode("Point", (lon, 40.0)),
            **fields,
        }

    def make_record(row_id: int, name: str, **fields) -> dict:
        return {"row_id": row_id, "dam_name": name, "country": " VELAVIA", **fields}

    input_dir = write_tables(
        tmp_path,
        barriers=[
            make_barrier(
                1, "Aldermere", 10.0, river="Sal", year_dam=1960, cap_mcm=-99.0
            ),
            make_barrier(2, "-99", 10.0005, dam_hgt_m=40.0),
            make_barrier(3, "Birchfall", 11.0, river="Tor"),
            make_barrier(4, "Birchfall", 12.0, river="Vel"),
            make_barrier(5, "Cedarholt", 13.0, year_dam=2030),
        ],
        register_rows=[
            make_record(
                1,
                "ALDERMÈRE",
                year_built="1961",
                capacity="10 Mcm",
                last_update=str(date(2001, 1, 1)),
            ),
            make_record(
                2, "Aldermer", river="Sal", capacity="12 Mcm", last_update="01/01/2020"
            ),
            make_record(3, "Birchfall", river="Vel", capacity="3"),
            make_record(4, "Birchfall"),
            make_record(5, "Aldermere", river="Ulm", year_built="1890"),
        ],
        planned_dams=[
            make_record(1, "Cedarholt", lon=13.01, lat=40.0, capacity_mw=80.0),
            make_record(2, "Aldermere", lon=20.0, lat=40.0, start_year=2035),
            make_record(3, "Aldermere", lon=20.0, lat=40.0, start_year=2035),
        ],
    )
    count_columns = ["mapped_points", "register_entries", "plans"]
    columns = [
        "inventory_id",
        *count_columns,
        "year",
        "height_m",
        "capacity_mcm",
        "power_mw",
    ]
    assert_same_rows(
        unified_dam_inventory(spark, input_dir).select(*columns),
        [
            ("barriers:1", 2, 2, 0, 1960, 40.0, 12.0, None),
            ("barriers:3", 1, 0, 0, None, None, None, None),
            ("barriers:4", 1, 1, 0, None, None, 3.0, None),
            ("barriers:5", 1, 0, 1, 2030, None, None, 80.0),
            ("planned_dams:2", 0, 0, 2, 2035, None, None, None),
            ("register_rows:4", 0, 1, 0, None, None, None, None),
            ("register_rows:5", 0, 1, 0, 1890, None, None, None),
        ],
    )


def test_inventory_includes_each_source_row_exactly_once(spark, odd_dir, tmp_path):
    dams = as_dicts(unified_dam_inventory(spark, odd_dir, str(tmp_path)))
    records = read_parquet_rows(tmp_path / "records")
    for source, rows in group_rows_by(records, "source").items():
        source_ids = [
            next(iter(row.values())) for row in read_raw_rows(odd_dir, source)
        ]
        assert sorted(row["source_id"] for row in rows) == sorted(source_ids)
    assert_same_rows(
        [
            (
                dam["inventory_id"],
                dam["mapped_points"] + dam["register_entries"] + dam["plans"],
            )
            for dam in dams
        ],
        [
            (inventory_id, len(rows))
            for inventory_id, rows in group_rows_by(records, "inventory_id").items()
        ],
    )


def test_inventory_separates_conflicting_name_matches_and_links_unmapped_records(
    spark, tmp_path
):
    def make_record(name: str, id_column: str = "row_id", **fields) -> dict:
        return {id_column: next(ids), "dam_name": name, "country": "Velavia", **fields}

    ids = iter(range(1, 100))
    input_dir = write_tables(
        tmp_path,
        barriers=[make_record("Aldermere", "dam_id", river="Sal", year_dam=1960)],
        register_rows=[
            make_record("Aldermere", river="Ulm", year_built="1965"),
            make_record("Aldermere", river="Sal", year_built="2015"),
            make_record("Dunwater", river="Tor", year_built="1980"),
            make_record("Dunwater", river="Tor"),
            make_record("Dunwatter", river="Tor", year_built="1981"),
            make_record("Elmgate 1"),
            make_record("Elmgate 2"),
            make_record("Fernby", river="Vel", year_built="1900"),
            make_record("Fernby", river="Vel", year_built="2000"),
            make_record("Fernby", river="Vel"),
        ],
        planned_dams=[
            make_record("Gorsedale", lon=lon, lat=40.0, start_year=2030)
            for lon in (20.0, 20.0001, 25.0)
        ],
    )
    unified_dam_inventory(spark, input_dir, input_dir)
    groups = group_rows_by(
        read_parquet_rows(tmp_path / "records"), "inventory_id"
    ).values()
    expected = [[1], [2], [3], [4, 5, 6], [7], [8], [9], [10], [11], [12, 13], [14]]
    assert (
        sorted(sorted(record["source_id"] for record in records) for records in groups)
        == expected
    )
