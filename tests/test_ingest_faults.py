"""Test that ingest failures and problematic input files do not cause data loss."""

from pathlib import Path

from tests.support.deliveries import workbook
from tests.support.rows import assert_same_rows, read_parquet_rows, write_tables
from weirworks.cli import main
from weirworks.operators.frames import create_small_df
from weirworks.plans.ingest.database import build_db_from_csv
from weirworks.plans.ingest.exports import wrangle_to_csv, wrangle_to_parquet
from weirworks.plans.ingest.manifest import DatasetSpec, layer_manifest
from weirworks.plans.ingest.refresh import IngestRun, ingest, overnight_ingest
from weirworks.sources.catalog import Database
from weirworks.sources.csv_text import parse_csv_files
from weirworks.sources.deliveries import (
    TOO_MANY_COLUMNS,
    load_as_table,
    drop_lineage_columns,
)


def test_interrupted_run_followed_by_failed_write_preserves_live_table(spark, tmp_path):
    def make_manifest(run_no: int) -> list[DatasetSpec]:
        return layer_manifest(
            write_tables(
                tmp_path / str(run_no), barriers=[{"dam_id": run_no}, {"dam_id": 0}]
            )
        )[:1]

    database = Database.open(spark)
    staging_dir = f"{tmp_path}/staging"
    ingest(make_manifest(1), staging_dir, database)
    IngestRun.begin(spark, staging_dir, make_manifest(2), resume=False).stage(
        make_manifest(2)[0]
    )
    # Corrupt the first data page. The footer stays valid, so the failure only surfaces during the write.
    [corrupt_spec] = make_manifest(3)
    content = Path(corrupt_spec.path).read_bytes()
    Path(corrupt_spec.path).write_bytes(content[:4] + b"\xff" * 40 + content[44:])

    assert ingest([corrupt_spec], staging_dir, database)[0].status == "failed"
    spark.catalog.refreshTable(f"{database.name}.gdw")
    assert_same_rows(database.table("gdw").select("dam_id"), [(0,), (1,)])


def test_table_can_be_replaced_with_different_schema(spark, tmp_path):
    input_dir = write_tables(tmp_path, reservoirs=[{"dam_id": 4}])
    database = Database.open(spark)
    for source in ("basins", "reservoirs"):
        ingest(
            [DatasetSpec("lakes", f"{input_dir}/{source}.parquet")],
            f"{tmp_path}/staging",
            database,
        )
    assert database.table_names() == ["lakes"]
    assert_same_rows(database.table("lakes"), [(4, None, None)])


def test_overnight_ingest_reports_failed_dataset(spark, tmp_path):
    input_dir = write_tables(tmp_path, barriers=[{"dam_id": 1}])
    # Simulate corruption: the basins layer is not a valid Parquet file.
    (tmp_path / "basins.parquet").write_bytes(b"cut off")
    options = [
        "--data-dir",
        input_dir,
        "--out-dir",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/counts",
    ]
    assert main(["run", "overnight_ingest", *options]) == 1
    expected_counts = [
        ("gdw", 1),
        ("basinatlas", None),
        ("riveratlas", 0),
        ("ffr", 0),
        ("fhred", 0),
    ]
    assert_same_rows(read_parquet_rows(tmp_path / "counts"), expected_counts)
    assert [
        row["dataset"]
        for row in read_parquet_rows(tmp_path / "out/outcomes")
        if row["error"]
    ] == ["basinatlas"]


def test_headers_resembling_metadata_columns_load_as_data(spark, tmp_path):
    header = [
        " Row No",
        " File ID",
        " Row Index",
        "source file",
        "source row",
        "row index",
    ]
    cells = list("abcdef")
    columns = [
        "_row_no",
        "_file_id",
        "_row_index",
        "source_file",
        "source_row",
        "row_index",
    ]
    input_dir = write_tables(
        tmp_path,
        register_books=[{"file_id": 1, "file_bytes": workbook([header, cells])}],
        planned_files=[
            {"file_id": 1, "csv_text": f"{','.join(header)}\n{','.join(cells)}"}
        ],
    )
    for load_job in (overnight_ingest, build_db_from_csv):
        database = Database.open(spark)
        report_df = load_job(spark, input_dir, database=database.name)
        assert_same_rows(database.table("fhred").select(*columns), [cells])
    assert_same_rows(report_df.filter("table_name = 'fhred'"), [("fhred", 1, 6)])
    assert_same_rows(
        wrangle_to_csv(spark, input_dir).filter("dataset = 'fhred'"),
        [("fhred", 1, 0, 0)],
    )
    parquet_report_df = wrangle_to_parquet(spark, input_dir).filter("dataset = 'fhred'")
    assert_same_rows(parquet_report_df, [("fhred", name, 1, 0) for name in columns])


def test_file_with_too_many_columns_is_quarantined_while_others_load(spark, tmp_path):
    files = [
        (1, None, "Name,Year\nAlder,1990"),
        (2, None, "a,b,c,d,e,Name\n1,2,3,4,5,6"),
        (3, None, "River\nSal"),
    ]
    parsed_df = parse_csv_files(
        create_small_df(
            spark, files, "file_id bigint, received_at timestamp, csv_text string"
        )
    )
    loaded_df = drop_lineage_columns(
        load_as_table(parsed_df, str(tmp_path), max_columns=4)
    )
    assert loaded_df.columns == ["name", "river", "year"]
    assert_same_rows(loaded_df, [("Alder", None, "1990"), (None, "Sal", None)])
    rejected_rows = read_parquet_rows(tmp_path / "verdict=rejected")
    assert [(row["file_id"], row["problem"]) for row in rejected_rows] == [
        (2, TOO_MANY_COLUMNS)
    ]
