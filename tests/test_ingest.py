"""Test database ingestion and exports, including corrupt datasets and interrupted runs."""

import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support.deliveries import read_csv_text, read_workbook, workbook
from tests.support.plans import formatted_plan
from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    get_file_mtimes,
    read_raw_rows,
    read_parquet_rows,
    write_tables,
)
from tests.support.shapes import well_known_text
from weirworks.plans.dams.flagship import largest_dams
from weirworks.plans.ingest import exports
from weirworks.plans.ingest.database import (
    build_db_from_csv,
    create_table_as,
    count_non_null_cells,
    load_csv_exports,
)
from weirworks.plans.ingest.manifest import DatasetSpec, layer_manifest
from weirworks.plans.ingest.refresh import (
    IngestRun,
    ingest,
    build_ingest_report,
    overnight_ingest,
)
from weirworks.sources.catalog import Database
from weirworks.sources.deliveries import drop_lineage_columns

LAYER_TABLES = {
    "gdw": "barriers",
    "basinatlas": "basins",
    "riveratlas": "river_network",
    "ffr": "reaches",
}


def expected_clean_tables(data_dir: str, parsed_files: list) -> dict[str, list[dict]]:
    """Return the expected rows of all five tables, building `fhred` from `parsed_files`."""

    def clean_value(table: str, value: object) -> object:
        is_nan = isinstance(value, float) and math.isnan(value)
        return None if is_nan or (table == "gdw" and value in (-99, "-99")) else value

    tables = {
        table: [
            {
                name.replace("reach_id", "hyriv_id"): clean_value(table, value)
                for name, value in row.items()
            }
            for row in read_raw_rows(data_dir, layer)
        ]
        for table, layer in LAYER_TABLES.items()
    }
    columns = {
        name for header, _ in filter(None, parsed_files) for name in header if name
    }
    rows = [
        {name: row.get(name) for name in columns}
        for _, rows in filter(None, parsed_files)
        for row in rows.values()
    ]
    return {**tables, "fhred": rows}


def expected_tables_with_register(data_dir: str) -> dict[str, list[dict]]:
    return expected_clean_tables(
        data_dir,
        [
            read_workbook(file["file_bytes"])
            for file in read_raw_rows(data_dir, "register_books")
        ],
    )


def expected_csv_tables(data_dir: str) -> dict[str, list[dict]]:
    def to_csv_value(value: object) -> object:
        return (
            well_known_text(value)
            if isinstance(value, bytes)
            else None if value == "" else value
        )

    tables = expected_clean_tables(
        data_dir,
        [
            read_csv_text(file["csv_text"])
            for file in read_raw_rows(data_dir, "planned_files")
        ],
    )
    return {
        table: [{name: to_csv_value(row[name]) for name in row} for row in rows]
        for table, rows in tables.items()
    }


def test_overnight_ingest_loads_all_values_and_is_idempotent(spark, data_dir, tmp_path):
    expected = expected_tables_with_register(data_dir)
    database = Database.open(spark)
    for _ in range(2):
        counts_df = overnight_ingest(spark, data_dir, str(tmp_path), database.name)
        assert_same_rows(
            counts_df, [(table, len(rows)) for table, rows in expected.items()]
        )
    for table, rows in expected.items():
        assert_same_rows(
            database.table(table).toArrow().select(list(rows[0])).to_pylist(), rows
        )


def test_failed_dataset_keeps_existing_table_while_others_are_replaced(spark, tmp_path):
    old_manifest = layer_manifest(
        write_tables(
            tmp_path / "old", barriers=[{"dam_id": 1}], basins=[{"hybas_id": 1}]
        )
    )
    new_manifest = layer_manifest(
        write_tables(tmp_path / "new", basins=[{"hybas_id": 2}, {"hybas_id": 3}])
    )
    # Simulate corruption: the new dam layer is not a valid Parquet file.
    Path(new_manifest[0].path).write_bytes(b"cut off")
    database = Database.open(spark, f"{tmp_path}/it's a database")
    staging_dir = f"{tmp_path}/staging area"
    ingest(old_manifest[:2], staging_dir, database)

    report_df = build_ingest_report(
        ingest(new_manifest[:2], staging_dir, database), database
    )
    summary_df = report_df.selectExpr(
        "dataset", "status", "row_count", "table_rows", "error IS NULL"
    )
    assert_same_rows(
        summary_df,
        [("gdw", "failed", None, 1, False), ("basinatlas", "ok", 2, 2, True)],
    )

    other_database = Database.open(spark)
    ingest(new_manifest[:2], staging_dir, other_database)
    assert other_database.table_names() == [
        "basinatlas"
    ], "files staged by an earlier run must not be loaded"


def test_each_refresh_replaces_previous_rows(spark, tmp_path):
    database = Database.open(spark)
    for run_no in range(4):
        manifest = layer_manifest(
            write_tables(tmp_path, barriers=[{"dam_id": run_no}])
        )[:1]
        ingest(manifest, f"{tmp_path}/staging", database)
        assert_same_rows(database.table("gdw").select("dam_id"), [(run_no,)])


def test_resume_reuses_completed_files_and_restages_partial_writes(
    spark, odd_dir, tmp_path
):
    manifest = layer_manifest(odd_dir)[:3]
    staging_dir = str(tmp_path)
    database = Database.open(spark)
    interrupted_run = IngestRun.begin(spark, staging_dir, manifest, resume=False)
    interrupted_run.stage(manifest[0])
    spark.read.parquet(manifest[1].path).limit(3).write.parquet(
        interrupted_run.staged_table(manifest[1]).location(1)
    )
    gdw_mtimes = get_file_mtimes(tmp_path / "gdw")

    outcomes = ingest(manifest, staging_dir, database, resume=True)
    assert [outcome.staged_in_attempt for outcome in outcomes] == [1, 2, 2]
    assert get_file_mtimes(tmp_path / "gdw") == gdw_mtimes
    assert_same_rows(
        database.row_counts(),
        [(spec.table, len(read_parquet_rows(spec.path))) for spec in manifest],
    )

    all_mtimes = get_file_mtimes(tmp_path)
    assert ingest(manifest, staging_dir, database, resume=True) == outcomes
    assert get_file_mtimes(tmp_path) == all_mtimes

    changed_spec = replace(manifest[0], clear_sentinels=False)
    assert (
        ingest([changed_spec], staging_dir, database, resume=True)[0].staged_in_attempt
        == 3
    )


def test_manifest_supports_plain_file_sources(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook([["Dam Name", "Year"], [1990, -99]]))
    (tmp_path / "b.xlsx").write_bytes(workbook([["DAM NAME"], ["Alder"]]))
    (tmp_path / "a.csv").write_bytes(b'Dam Name,Capacity (MW)\r\n7,1.5\r\n8,"2"\r\n')
    manifest = [
        DatasetSpec("Books", f"{tmp_path}/*.xlsx", "xlsx", clear_sentinels=True),
        DatasetSpec("typed", f"{tmp_path}/a.csv", "csv", text_columns=["dam_name"]),
        DatasetSpec(
            "declared",
            f"{tmp_path}/a.csv",
            "csv",
            csv_options={"schema": "dam int, power string"},
        ),
        DatasetSpec("texts", f"{tmp_path}/*.csv", "mixed_csv"),
        DatasetSpec(
            "lakes",
            write_tables(tmp_path / "layers", reservoirs=[{"dam_id": 4}]),
            "layers",
            "reservoirs",
        ),
        DatasetSpec("unknown", str(tmp_path), "shapefile"),
    ]
    database = Database.open(spark)
    assert [
        outcome.status for outcome in ingest(manifest, f"{tmp_path}/staging", database)
    ] == [*["ok"] * 5, "failed"]
    assert_same_rows(
        drop_lineage_columns(database.table("books")), [("1990", None), ("Alder", None)]
    )
    assert_same_rows(database.table("typed"), [("7", 1.5), ("8", 2.0)])
    assert_same_rows(database.table("declared"), [(7, "1.5"), (8, "2")])
    assert_same_rows(
        drop_lineage_columns(database.table("texts")), [("7", "1.5"), ("8", "2")]
    )
    assert_same_rows(database.table("lakes"), [(4, None, None)])


@pytest.mark.parametrize("name", ["", "..", "a/../../b", "Deliveries"])
def test_dataset_spec_rejects_unsafe_or_reserved_names(name):
    with pytest.raises(ValueError, match="cannot be the name"):
        DatasetSpec(name, "anywhere")


def test_wrangle_to_parquet(spark, odd_dir):
    expected = [
        (table, name, len(rows), sum(row[name] is None for row in rows))
        for table, rows in expected_tables_with_register(odd_dir).items()
        for name in rows[0]
    ]
    assert_same_rows(exports.wrangle_to_parquet(spark, odd_dir), expected)


def test_wrangle_to_csv(spark, data_dir):
    expected = [
        (
            table,
            len(rows),
            len(rows) - 1,
            sum(table in LAYER_TABLES and row["shape"] is not None for row in rows),
        )
        for table, rows in expected_csv_tables(data_dir).items()
    ]
    assert_same_rows(exports.wrangle_to_csv(spark, data_dir), expected)


def test_sink_csv_is_idempotent_and_preserves_values_and_unrelated_files(
    spark, data_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the job's own file")
    exports.sink_csv(spark, data_dir, str(tmp_path))
    dams_df = exports.sink_csv(spark, data_dir, str(tmp_path))
    columns = [*dams_df.columns[:-1], "shape"]
    assert_same_rows(
        dams_df,
        [
            [dam[name] for name in columns]
            for dam in expected_csv_tables(data_dir)["gdw"]
        ],
    )
    assert (tmp_path / "notes.txt").exists()


def test_build_db_from_csv(spark, data_dir, tmp_path):
    tables = expected_csv_tables(data_dir)
    database = Database.open(spark)
    expected = [
        (
            table,
            len(rows),
            sum(value is not None for row in rows for value in row.values()),
        )
        for table, rows in tables.items()
    ]
    assert_same_rows(
        build_db_from_csv(spark, data_dir, str(tmp_path), database.name), expected
    )
    assert_same_rows(database.table("gdw").drop(exports.ROW_INDEX), tables["gdw"])
    row_index_df = database.table("ffr").select(exports.ROW_INDEX)
    assert_same_rows(row_index_df, [(index,) for index in range(len(tables["ffr"]))])
    top_capacities = [dam["cap_mcm"] for dam in as_dicts(largest_dams(spark, data_dir))]
    assert [
        dam["cap_mcm"] for dam in read_parquet_rows(tmp_path / "checks/largest_dams")
    ] == top_capacities
    with pytest.raises(ValueError, match="already has"):
        load_csv_exports(f"{tmp_path}/csv", database)


def test_count_non_null_cells_scans_loaded_tables_only_if_rows_are_missing(
    spark, tmp_path
):
    csv_by_table = {"odd": '0,7,a\n0,7,a\n1,,\n2,,"b\nc"\n3,8,""\n', "bare": ""}
    for name, text in csv_by_table.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(
            f"{exports.ROW_INDEX},id,name\n{text}"
        )
    database = Database.open(spark, f"{tmp_path}/database")
    load_metrics = load_csv_exports(str(tmp_path), database, list(csv_by_table))
    report_df = count_non_null_cells(database, load_metrics)
    assert "Scan parquet" not in formatted_plan(report_df)
    assert_same_rows(report_df, [("odd", 5, 6), ("bare", 0, 0)])
    assert_same_rows(report_df, count_non_null_cells(database))

    database.create_table("other", spark.range(3))
    spark.sql(f"INSERT OVERWRITE {database.name}.odd VALUES (0, 7, NULL)")
    assert_same_rows(
        count_non_null_cells(database, load_metrics),
        [("odd", 1, 1), ("bare", 0, 0), ("other", 3, 3)],
    )


def test_create_table_as_fails_without_overwriting_existing_table(
    spark, odd_dir, sample_dir
):
    database = Database.open(spark)
    row_count = create_table_as(spark, odd_dir, database=database.name).count()
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        create_table_as(spark, sample_dir, database=database.name)
    assert database.table("basinatlas").count() == row_count
