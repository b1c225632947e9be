"""Test XLSX and CSV parsing against reference readers built on the standard library."""

import re
from collections import Counter
from datetime import date

from pyspark.sql.functions import spark_partition_id

from tests.support.deliveries import (
    REGISTER_HEADER,
    cleaned,
    read_csv_text,
    read_workbook,
    workbook,
    read_workbook_records,
)
from tests.support.rows import (
    assert_same_rows,
    read_raw_rows,
    read_parquet_rows,
    write_tables,
)
from weirworks.plans.dams.timeline import explore_datasets
from weirworks.plans.deliveries.planned_files import scan_csv
from weirworks.plans.deliveries.register_books import scan_xlsx
from weirworks.sources.tables import read_table
from weirworks.sources.workbooks import parse_workbooks


def test_scan_xlsx(spark, data_dir, tmp_path):
    columns = ["file_id", "sheet_row", *map(cleaned, REGISTER_HEADER)]
    expected = [
        [record[name] for name in columns] for record in read_workbook_records(data_dir)
    ]
    assert_same_rows(scan_xlsx(spark, data_dir, str(tmp_path)), expected)

    files = read_raw_rows(data_dir, "register_books")
    rejected_ids = [
        row["file_id"]
        for row in read_parquet_rows(tmp_path / "workbooks")
        if row["problem"]
    ]
    assert sorted(rejected_ids) == sorted(
        file["file_id"] for file in files if not read_workbook(file["file_bytes"])
    )


def test_scan_xlsx_converts_all_cell_types_to_strings(spark, tmp_path):
    expected_by_cell = {
        " padded & kept ": " padded & kept ",
        ("Al", "der"): "Alder",
        "one_x000D_two": "one\rtwo",
        1990.0: "1990",
        -99: "-99",
        1.5e-7: "0.00000015",
        date(2020, 2, 3): "2020-02-03",
        date(2020, 2, 4): "2020-02-04",
        b's="1"><v>59.75</v>': "1900-02-28",
        b"><v>0.10000000000000001</v>": "0.1",
        b't="str"><f>UPPER("a")</f><v>A</v>': "A",
        b't="b"><v>1</v>': "TRUE",
        b't="inlineStr"><is><t>Kawa</t><rPh><t>hint</t></rPh></is>': "Kawa",
    }
    xlsx_bytes = workbook(
        [["DAM NAME"], *([cell] for cell in expected_by_cell), [""], [b's="1">']]
    )
    records_df = scan_xlsx(
        spark,
        write_tables(
            tmp_path, register_books=[{"file_id": 1, "file_bytes": xlsx_bytes}]
        ),
    )
    assert_same_rows(
        records_df.select("sheet_row", "dam_name"),
        enumerate(expected_by_cell.values(), start=2),
    )


def test_large_sheet_parsing_is_all_or_nothing(spark, tmp_path):
    rows = [["Dam Name"], *([f"Dam {row_no}"] for row_no in range(2, 25_000))]
    # Simulate corruption: the last cell of the second workbook has malformed XML.
    workbooks = [workbook(rows), workbook([*rows, [b"><v>1"]])]
    input_dir = write_tables(
        tmp_path,
        register_books=[
            {"file_id": n, "file_bytes": data} for n, data in enumerate(workbooks)
        ],
    )
    records_df = scan_xlsx(spark, input_dir).select("file_id", "sheet_row", "dam_name")
    assert_same_rows(
        records_df, [(0, row_no, f"Dam {row_no}") for row_no in range(2, 25_000)]
    )


def test_parse_workbooks_repartitions_single_partition_input(cluster_like, sample_dir):
    parsed_df = parse_workbooks(
        read_table(cluster_like, sample_dir, "register_books").coalesce(1)
    )
    assert parsed_df.select(spark_partition_id()).distinct().count() > 4


def test_explore_datasets(spark, data_dir):
    barrier_years = [
        dam["year_dam"] or 0 for dam in read_raw_rows(data_dir, "barriers")
    ]
    raw_years = [record["year"] or "" for record in read_workbook_records(data_dir)]
    register_years = [
        int(text[:4]) for text in raw_years if re.fullmatch(r"[0-9]{4}(\.0)?", text)
    ]
    reach_basin_ids = {reach["bas_id"] for reach in read_raw_rows(data_dir, "reaches")}
    expected = [
        ("future_dams", None, sum(year > 2021 for year in barrier_years)),
        (
            "shared_basin_ids",
            None,
            sum(
                basin["hybas_id"] in reach_basin_ids
                for basin in read_raw_rows(data_dir, "basins")
            ),
        ),
        *(
            ("barrier_year", year, count)
            for year, count in Counter(barrier_years).items()
            if year >= 1900
        ),
        *(
            ("register_year", year, count)
            for year, count in Counter(register_years).items()
            if year >= 1900
        ),
    ]
    assert_same_rows(explore_datasets(spark, data_dir), expected)


def test_scan_csv_matches_stdlib_csv_reader(spark, data_dir):
    expected = [
        (
            file["file_id"],
            record_no,
            record.get("dam_name"),
            record.get("capacity_(mw)"),
            record.get("remarks"),
        )
        for file in read_raw_rows(data_dir, "planned_files")
        if (parsed := read_csv_text(file["csv_text"]))
        for record_no, record in parsed[1].items()
    ]
    records_df = scan_csv(spark, data_dir)
    assert_same_rows(
        records_df.select(
            "file_id", "record_no", "dam_name", "capacity_text", "remarks"
        ),
        expected,
    )


def test_scan_csv_quarantines_invalid_input_and_does_not_truncate_large_input(
    spark, tmp_path
):
    # Synthetic files: one with an extra field, one with colliding column names, one with malformed quoting.
    csv_texts = ["Remarks\na\nb,c\nd", "Lon,LON\n1,2", 'Remarks\n"open\nx"y"']
    long_remark = '"a",\n' * 100_000
    csv_texts += [
        'Remarks\n"' + long_remark.replace('"', '""') + '"',
        "Remarks\n" + "\n".join(map(str, range(1, 9001))),
    ]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(csv_texts)
    ]
    records_df = scan_csv(
        spark, write_tables(tmp_path, planned_files=files), str(tmp_path)
    ).filter("file_id != 2")

    expected = [
        (0, 1, "a"),
        (0, 3, "d"),
        (3, 1, long_remark),
        *((4, n, str(n)) for n in range(1, 9001)),
    ]
    assert_same_rows(records_df.select("file_id", "record_no", "remarks"), expected)
    assert_same_rows(
        [
            (row["file_id"], row["row_no"], row["problem"])
            for row in read_parquet_rows(tmp_path / "records/verdict=rejected")
        ],
        [
            (0, 2, "more fields than the header has"),
            (1, 0, "column names collide after cleaning"),
        ],
    )
