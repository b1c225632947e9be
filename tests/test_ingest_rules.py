"""Test manifest-defined data cleaning rules and verification of the resulting database."""

from datetime import date

import pytest

from tests.support.deliveries import workbook, read_workbook_records
from tests.support.rows import (
    assert_same_rows,
    get_file_mtimes,
    read_parquet_rows,
    write_tables,
)
from weirworks.cli import main
from weirworks.plans.ingest.database import describe_table, list_tables, row_count_audit
from weirworks.plans.ingest.manifest import DatasetSpec, layer_manifest
from weirworks.plans.ingest.refresh import (
    ingest_tidy_rules,
    load_database,
    read_staged_tables,
)
from weirworks.plans.ingest.verification import verify_database


def test_workbook_cells_are_cast_to_declared_types(spark, tmp_path):
    sheet_rows = [
        ["DamName", "Year", "Height (m)", "Last Update", "Remarks"],
        [1990, " 1990.0 ", "approx. 1,250.5 m", "31/12/2020", " as is "],
        [" -99 ", "-99.0", "-99 m", "-99", "x"],
        ["Alder", "99999999999", "tall", "31/02/2020", "x"],
    ]
    contents = [
        workbook(sheet_rows),
        workbook([["dam name", "DAM-NAME"], ["Birch", "Cedar"]]),
        b"made-up damage",
    ]
    files = [
        {"file_id": file_id, "file_bytes": content}
        for file_id, content in enumerate(contents, start=1)
    ]
    register_df = ingest_tidy_rules(
        spark, write_tables(tmp_path, register_books=files), str(tmp_path)
    )
    expected_types = "bigint int string string string int double double string date"
    assert [data_type for _, data_type in register_df.dtypes] == expected_types.split()
    expected = [
        (1, 2, "1990", 1990, 1250.5, date(2020, 12, 31)),
        (1, 3, None, None, None, None),
        (1, 4, "Alder", None, None, None),
        (2, 2, "Birch", None, None, None),
    ]
    assert_same_rows(
        register_df.drop("country", "river", "res_capacity", "status"), expected
    )
    cast_failures = [
        (1, 4, "year", "99999999999"),
        (1, 4, "height_m", "tall"),
        (1, 4, "last_update", "31/02/2020"),
    ]
    assert_same_rows(
        read_parquet_rows(tmp_path / "staging/unreadable_cells/fhred"), cast_failures
    )
    undeclared_df = read_staged_tables(spark, f"{tmp_path}/staging")["fhred"].select(
        "remarks", "dam_name_2"
    )
    assert_same_rows(
        undeclared_df.distinct(), [(" as is ", None), ("x", None), (None, "Cedar")]
    )


def test_cleaning_rules_preserve_all_rows(spark, odd_dir):
    expected = [
        (record["file_id"], record["sheet_row"])
        for record in read_workbook_records(odd_dir)
    ]
    assert_same_rows(
        ingest_tidy_rules(spark, odd_dir).select("file_id", "sheet_row"), expected
    )


@pytest.mark.parametrize("kind", ["csv", "mixed_csv"])
def test_cleaning_rules_apply_to_csv_datasets(spark, tmp_path, kind):
    (tmp_path / "a.csv").write_text("DamId,Capacity (MW)\n7,12.5 MW\n8,none\n")
    column_types = {"dam_id": "bigint", "capacity_mw": "number_with_unit"}
    spec = DatasetSpec(
        "plans",
        f"{tmp_path}/a.csv",
        kind,
        name_style="snake",
        column_types=column_types,
    )
    assert_same_rows(
        spec.load(spark, str(tmp_path)).select(*column_types), [(7, 12.5), (8, None)]
    )


def test_dataset_spec_rejects_unknown_column_type():
    with pytest.raises(ValueError, match="types from"):
        DatasetSpec("plans", "anywhere", column_types={"year": "roman"})


def test_verifies_existing_database_without_modifying_it(spark, tmp_path, capsys):
    dams = [
        {
            "dam_id": 1,
            "dam_name": "Alder",
            "country": "Velavia",
            "hyriv_id": 7,
            "dis_avg_ls": 5,
            "cap_mcm": 2.0,
        },
        {
            "dam_id": 2,
            "dam_name": "Birch",
            "country": "Velavia",
            "hyriv_id": 7,
            "dis_avg_ls": 9,
            "cap_mcm": -99.0,
        },
    ]
    reaches = [{"objectid": n, "reach_id": 7, "csi": 40.0 * n} for n in (1, 2)]
    row_counts = [
        ("basinatlas", 0),
        ("ffr", 2),
        ("fhred", 0),
        ("gdw", 2),
        ("riveratlas", 0),
    ]
    base_dir = write_tables(tmp_path, barriers=dams, reaches=reaches)
    staging_dir = f"{tmp_path}/staging"
    assert_same_rows(row_count_audit(spark, base_dir, base_dir), row_counts)
    mtimes_before = get_file_mtimes(tmp_path)

    summary_df = verify_database(spark, staging_dir, "Velavia", k=1)["summary"]
    expected = [
        *(
            ("row_count", n, name, None, float(count), None)
            for n, (name, count) in enumerate(row_counts, start=1)
        ),
        ("gdw_column", 1, "dam_id", "bigint", None, None),
        ("joined_pairs", 1, None, None, 4.0, None),
        ("largest_dam", 1, "Alder", "Velavia", 2.0, None),
        ("top_dam", 1, "Birch", "Velavia", 9.0, 60.0),
    ]
    assert_same_rows(
        summary_df.filter("check_name != 'gdw_column' OR item_no = 1"), expected
    )
    assert_same_rows(row_count_audit(spark, existing=staging_dir), row_counts)
    assert_same_rows(
        list_tables(spark, existing=staging_dir), [row[:1] for row in row_counts]
    )
    assert (
        describe_table(spark, existing=staging_dir).filter("table_name = 'gdw'").count()
        == 15
    )
    assert (
        main(["verify", staging_dir, "--country", "Velavia"]) == 0
        and "dams_with_rivers" in capsys.readouterr().out
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_verify_database_reports_missing_tables(spark, tmp_path):
    database = load_database(
        spark, layer_manifest(write_tables(tmp_path))[:3], str(tmp_path)
    )
    with pytest.raises(LookupError, match="ffr, fhred"):
        verify_database(spark, database.name)
