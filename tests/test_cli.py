"""End-to-end tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from tests.support.rows import assert_same_rows, read_parquet_rows
from weirworks.cli import main
from weirworks.jobs import discover_jobs
from weirworks.plans.dams.flagship import top_dams_connectivity

pytestmark = pytest.mark.usefixtures("spark")

TOP_DAMS_SQL = """
    SELECT dam_name, gdw.country, max(dis_avg_ls) AS discharge, avg(csi) AS connectivity
    FROM gdw JOIN ffr USING (hyriv_id)
    WHERE gdw.country = 'Turkey'
    GROUP BY ALL
    ORDER BY discharge DESC, dam_name NULLS LAST
    LIMIT 5
"""


def test_list_includes_all_jobs_and_matches_docs(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(f"- `{name}`: " in listing for name in discover_jobs())
    documented = (Path(__file__).parents[1] / "docs/jobs.md").read_text(
        encoding="utf-8"
    )
    assert listing == documented, "run: python -m weirworks list > docs/jobs.md"


def test_run_passes_options_as_job_parameters(spark, odd_dir, tmp_path):
    options = [
        "--data-dir",
        odd_dir,
        "--country",
        "007",
        "--k",
        "2",
        "--save",
        f"{tmp_path}/answer",
    ]
    assert main(["run", "top_dams_connectivity", *options]) == 0
    assert len(read_parquet_rows(tmp_path / "answer")) == 2
    assert_same_rows(
        read_parquet_rows(tmp_path / "answer"),
        top_dams_connectivity(spark, odd_dir, "007", 2),
    )


def test_partial_ingest_failure_exits_nonzero_and_loaded_tables_are_queryable(
    spark, odd_dir, tmp_path
):
    datasets = [
        {
            "name": "GDW",
            "path": odd_dir,
            "type": "layers",
            "layer": "barriers",
            "clear_sentinels": True,
        },
        {"name": "lakes", "path": f"{tmp_path}/absent"},
        {
            "name": "FFR",
            "path": f"{odd_dir}/reaches.parquet",
            "renames": {"reach_id": "hyriv_id"},
        },
    ]
    (tmp_path / "manifest.json").write_text(json.dumps(datasets))
    staging_args = ["--staging", f"{tmp_path}/staging"]
    assert (
        main(
            [
                "ingest",
                f"{tmp_path}/manifest.json",
                "--database",
                "from_manifest",
                *staging_args,
            ]
        )
        == 1
    )
    assert (
        main(["sql", TOP_DAMS_SQL, "--save", f"{tmp_path}/answer", *staging_args]) == 0
    )
    assert_same_rows(
        read_parquet_rows(tmp_path / "answer"), top_dams_connectivity(spark, odd_dir)
    )


def test_load_csv_loads_exported_files(spark, odd_dir, tmp_path, capsys):
    assert (
        main(
            ["run", "wrangle_to_csv", "--data-dir", odd_dir, "--out-dir", str(tmp_path)]
        )
        == 0
    )
    assert main(["load-csv", str(tmp_path), "--database", "from_exports"]) == 0
    assert "largest_dams" in capsys.readouterr().out
    assert spark.catalog.tableExists("from_exports.fhred")
