"""Tests for layered datasets, CSV I/O, snapshot and partitioned tables, and shared storage."""

import re
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.plans import formatted_plan
from tests.support.rows import assert_same_rows, get_file_mtimes
from tests.support.sessions import session_settings
from weirworks.operators.frames import create_small_df
from weirworks.sources.csv_files import infer_types, read_csv, write_csv
from weirworks.sources.layers import LayeredDataset
from weirworks.sources.parquet import write_parquet
from weirworks.sources.partitioned import PartitionedTable
from weirworks.sources.snapshots import Journal, SnapshotTable
from weirworks.storage import materialize, get_shared_root


def test_resolves_named_and_default_layers(spark, odd_dir, tmp_path):
    dataset = LayeredDataset.in_folder(spark, odd_dir)
    assert dataset.resolve() == "barrier_edits"
    with pytest.raises(LookupError, match="lakes"):
        dataset.read("lakes")
    write_parquet(dataset.read("basins"), f"{tmp_path}/copy")
    assert spark.read.parquet(f"{tmp_path}/copy").schema["shape"].metadata == {
        "crs": "EPSG:4326"
    }


def test_infers_double_only_when_cast_is_lossless(spark, tmp_path):
    long_id = str(2**53 + 1)
    (tmp_path / "a.csv").write_text(
        f"id,name,size,padded\n{long_id},Infinity,Infinity,{long_id}.0\n12.0,1990,1.5,1"
    )
    expected = [
        (long_id, "Infinity", float("inf"), f"{long_id}.0"),
        ("12.0", "1990", 1.5, "1"),
    ]
    assert_same_rows(read_csv(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(("text", "is_split"), [(' a,"b" ', True), ("a\nb", False)])
def test_csv_export_is_splittable_unless_fields_are_multiline(
    spark, tmp_path, text, is_split
):
    rows = [(n, text) for n in range(500)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        stored_df = write_csv(
            create_small_df(spark, rows, "id bigint, text string").coalesce(1),
            str(tmp_path),
        )
        assert (stored_df.rdd.getNumPartitions() > 1) == is_split
        assert_same_rows(stored_df, rows)


def test_type_inference_is_lossless(spark, tmp_path):
    rows = [
        (2**62 + 1, 1.0, str(10**20 + 1), "007", "12d", "NaN", None),
        (-3, 2.5e30, "1", "7", "7", "null", None),
    ]
    lines = [
        "id,size,long_id,code,suffixed,word,blank",
        *(",".join(map(str, row[:-1])) + "," for row in rows),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        *["string"] * 5,
    ]
    assert_same_rows(df, rows)


def test_type_inference_boundary_values(spark):
    values_by_type = {
        "bigint": [
            "0",
            "-7",
            "9" * 15,
            "-" + "9" * 15,
            "9" * 16,
            str(2**63 - 1),
            str(-(2**63)),
        ],
        "double": [
            "-0.0",
            "007.50",
            "9" * 15 + ".0",
            f"{2**53}.00",
            f"{2**53 + 1}.5",
            "1e5",
            "-1.5E-7",
        ],
        "string": [
            "-0",
            "00",
            "+1",
            "1.",
            ".5",
            " 1",
            "1\n",
            "",
            "@",
            "A1",
            "é",
            "9" * 16 + ".0",
            str(2**63),
            None,
        ],
    }
    cases = [
        (text, text, data_type)
        for data_type, values in values_by_type.items()
        for text in values
    ]
    cases += [
        (text, "1.5", "double")
        for text in ("Infinity", "-Infinity", "9" * 15, str(2**53), None)
    ]
    cases += [
        ("9" * 16, "1.5", "string"),
        ("Infinity", "1", "string"),
        ("Infinite", "1.5", "string"),
    ]
    *rows, expected_types = zip(*cases)
    df = create_small_df(
        spark, rows, ", ".join(f"case_{n} string" for n in range(len(cases)))
    )
    assert tuple(data_type for _, data_type in infer_types(df).dtypes) == expected_types
    assert infer_types(df.select("case_0").limit(0)).dtypes == [("case_0", "string")]


def test_type_inference_uses_at_most_one_regex_for_words_and_short_numbers(
    spark, monkeypatch
):
    strings_df = create_small_df(spark, [("1.5",)], "size string")
    plans = []
    monkeypatch.setattr(
        type(strings_df),
        "first",
        lambda df: plans.append(formatted_plan(df)) or df.head(),
    )
    assert infer_types(strings_df).dtypes == [("size", "double")]
    first_match = re.search(r"RLIKE\(\S+, \\A(\S+)\\z\)", plans[0])
    assert ">= A" in plans[0][: first_match.start()]
    assert all(
        re.fullmatch(first_match[1], number) for number in ("0", "-12", "12.0", "0.25")
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = [
        "a",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [(text, None, text) for text in texts]
    df = create_small_df(spark, rows, '`first, "name"` string, gap string, last string')
    assert_same_rows(write_csv(df, f"{tmp_path}/texts"), rows)


def test_commit_log_returns_latest_entry_at_every_length(spark, tmp_path):
    commit_log = Journal(spark, f"{tmp_path}/journal")
    assert commit_log.last() is None
    for n in range(18):
        commit_log.add({"number": n})
        assert commit_log.last() == {"number": n}


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('made-up failure'), id) AS id"
            )
        )
    with pytest.raises(ValueError, match="expected 3 rows"):
        table.replace(spark.range(4), expected_rows=3)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    for _ in range(2):
        table.replace(table.read().selectExpr("id + 5 AS id"))
    assert_same_rows(table.read(), [(10,), (11,), (12,)])


def test_partition_reload_leaves_other_partitions_unchanged(spark, tmp_path):
    other_countries = ["turkey", " Turkey", "a/b=c", "007", "", None]
    initial_df, updated_df = (
        create_small_df(
            spark,
            [(c, n) for c in ["Turkey", *other_countries]],
            "country string, n int",
        )
        for n in (1, 2)
    )
    table = PartitionedTable(spark, str(tmp_path), by="country")
    table.write(initial_df)
    mtimes_before = get_file_mtimes(tmp_path)
    table.reload("Turkey", updated_df)

    assert_same_rows(
        table.read(), [("Turkey", 2), *((country, 1) for country in other_countries)]
    )
    assert_same_rows(table.read_value(None), [(None, 1)])
    changed_files = mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    assert (
        len({path.parent for path, _ in changed_files if path.suffix == ".parquet"})
        == 1
    )
    table.reload("Turkey", updated_df.limit(0))
    assert_same_rows(table.read(), [(country, 1) for country in other_countries])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
