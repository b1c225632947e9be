"""Test geometry decoding, auditing and export against a non-vectorized reference decoder."""

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import shapes
from tests.support.rows import (
    assert_same_rows,
    read_raw_rows,
    read_parquet_rows,
    write_tables,
)
from weirworks.functions.geometry import shape_to_wkt
from weirworks.plans.layers.features import (
    export_geoparquet,
    geometry_audit,
    geometry_to_wkt,
)
from weirworks.sources.geoparquet import write_geoparquet
from weirworks.sources.layers import read_layer
from weirworks.sources.tables import LAYERS


@st.composite
def blobs(draw) -> bytes:
    """Generate WKB for every geometry type, sometimes corrupted by overwriting, inserting or truncating bytes."""
    geometry_type = draw(st.sampled_from(shapes.GEOMETRY_TYPES))
    coords_strategy = st.tuples(st.floats(), st.floats(-90, 90))
    for _ in range(
        shapes.GEOMETRY_TYPES.index(geometry_type) % 3
        + geometry_type.startswith("Multi")
    ):
        coords_strategy = st.lists(coords_strategy, max_size=3)
    wkb = shapes.encode(
        geometry_type, draw(coords_strategy), draw(st.sampled_from("<>"))
    )
    offset = draw(st.integers(0, len(wkb)))
    corrupted = wkb[:offset] + draw(st.binary(max_size=2)) + wkb[offset + 1 :]
    return draw(st.sampled_from([wkb, wkb, wkb[:offset], corrupted]))


def status(wkb: bytes | None) -> str:
    geometry_type, coords = shapes.decode(wkb)
    rings = [
        ring
        for polygon in shapes.extract_geometries(wkb, "Polygon")
        for ring in polygon
    ]
    has_degenerate_line = any(
        len(line) < 2 for line in shapes.extract_geometries(wkb, "LineString")
    )
    checks = {
        "missing": wkb is None,
        "unreadable": geometry_type is None,
        "empty": not shapes.flatten_points(coords),
        "out_of_range": not all(
            shapes.is_valid_lon_lat(*point) for point in shapes.flatten_points(coords)
        ),
        "degenerate": has_degenerate_line
        or any(len(ring) < 4 or ring[0] != ring[-1] for ring in rings),
    }
    return next((name for name, failed in checks.items() if failed), "ok")


def features(data_dir: str) -> list[tuple[str, int | None, bytes | None]]:
    return [
        (layer, next(iter(row.values())), row["shape"])
        for layer in LAYERS
        for row in read_raw_rows(data_dir, layer)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(blobs() | st.none(), min_size=1, max_size=6))
def test_shape_to_wkt_matches_reference_on_arbitrary_batches(batch):
    assert shape_to_wkt.func(pa.array(batch, pa.binary())).to_pylist() == list(
        map(shapes.well_known_text, batch)
    )


@pytest.mark.parametrize(
    ("kind", "parts", "text"),
    [
        ("Point", (1.0, -0.0), "POINT (1 0)"),
        ("Point", (1e-7, 1e21), "POINT (0.0000001 1000000000000000000000)"),
        ("LineString", [(1.0, 2.0), (3.5, 4.0)], "LINESTRING (1 2, 3.5 4)"),
        ("MultiPoint", [(1.0, 2.0), (3.0, 4.0)], "MULTIPOINT ((1 2), (3 4))"),
        ("MultiLineString", [[], [(0.1, 0.2)]], "MULTILINESTRING (EMPTY, (0.1 0.2))"),
        (
            "MultiPolygon",
            [[[(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)]]],
            "MULTIPOLYGON (((0 0, 1 0, 0 1)))",
        ),
        ("Polygon", [], "POLYGON EMPTY"),
    ],
)
def test_wkt_formatting(kind, parts, text):
    assert shape_to_wkt.func(
        pa.array([shapes.encode(kind, parts, ">")])
    ).to_pylist() == [text]


def test_geometry_to_wkt(spark, data_dir):
    expected = [
        (layer, feature_id, shapes.well_known_text(wkb))
        for layer, feature_id, wkb in features(data_dir)
    ]
    assert_same_rows(geometry_to_wkt(spark, data_dir), expected)


def test_geometry_audit(spark, data_dir, tmp_path):
    feature_counts = Counter()
    point_counts = Counter()
    invalid_features = []
    for layer, feature_id, wkb in features(data_dir):
        geometry_status = status(wkb)
        feature_counts[layer, geometry_status] += 1
        point_counts[layer, geometry_status] += len(
            shapes.flatten_points(shapes.decode(wkb)[1])
        )
        invalid_features += [(layer, feature_id, geometry_status)] * (
            geometry_status != "ok"
        )

    audit_df = geometry_audit(spark, data_dir, str(tmp_path))
    assert_same_rows(
        audit_df,
        [(*key, feature_counts[key], point_counts[key]) for key in feature_counts],
    )
    assert_same_rows(read_parquet_rows(tmp_path / "faulty_features"), invalid_features)


def test_export_geoparquet(spark, odd_dir, tmp_path):
    report_df = export_geoparquet(spark, odd_dir, str(tmp_path))
    expected = []
    for layer in LAYERS:
        rows = read_raw_rows(odd_dir, layer)
        geometry_types, coords = zip(*(shapes.decode(row["shape"]) for row in rows))
        lons, lats = zip(*shapes.flatten_points(list(coords)))
        type_names = ",".join(sorted(set(geometry_types) - {None}))
        expected.append(
            (
                layer,
                len(rows),
                geometry_types.count(None),
                type_names,
                min(lons),
                min(lats),
                max(lons),
                max(lats),
            )
        )

        exported_rows = [
            row if geometry_type else {**row, "shape": None}
            for row, geometry_type in zip(rows, geometry_types)
        ]
        assert_same_rows(read_parquet_rows(tmp_path / layer), exported_rows)
        unreadable_rows = [row for row in rows if status(row["shape"]) == "unreadable"]
        assert_same_rows(
            read_parquet_rows(tmp_path / "quarantine" / layer), unreadable_rows
        )
    assert_same_rows(report_df, expected)


def test_write_geoparquet_writes_per_file_metadata_and_removes_stale_files(
    spark, tmp_path
):
    dams = [
        {"dam_id": n, "shape": shapes.encode("Point", (float(n), -float(n)))}
        for n in range(12)
    ]
    layer_df = read_layer(
        spark, write_tables(tmp_path, barriers=dams) + "/barriers.parquet"
    )
    for num_partitions in (4, 2):
        write_geoparquet(
            layer_df.repartition(num_partitions),
            f"{tmp_path}/with space",
            f"{tmp_path}/quarantine",
        )

    files = list((tmp_path / "with space").glob("*.parquet"))
    assert len(files) == 2
    for file in files:
        geo_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])
        ids = [row["dam_id"] for row in read_parquet_rows(file)]
        column_metadata = geo_metadata["columns"][geo_metadata["primary_column"]]
        assert (column_metadata["encoding"], column_metadata["geometry_types"]) == (
            "WKB",
            ["Point"],
        )
        assert column_metadata["crs"]["id"] == {"authority": "EPSG", "code": 4326}
        assert column_metadata["bbox"] == [min(ids), -max(ids), max(ids), -min(ids)]
