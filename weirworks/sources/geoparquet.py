"""Write GeoParquet: Parquet with footer metadata that gives GIS tools the geometry column and its bounding box.

Spark's writer cannot add footer metadata, so each task streams its Arrow batches to its own part file.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from weirworks.functions import wkb
from weirworks.functions.geometry import BOUNDS_COLUMNS, summarize
from weirworks.sources.layers import LON_LAT, find_geometry_column
from weirworks.storage import qualify_path

ROW_GROUP_BYTES = 64 << 20

# WGS 84 longitude and latitude, in the PROJJSON format required by GeoParquet.
_LON_LAT_PROJJSON = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": "Geodetic latitude",
                "abbreviation": "Lat",
                "direction": "north",
                "unit": "degree",
            },
            {
                "name": "Geodetic longitude",
                "abbreviation": "Lon",
                "direction": "east",
                "unit": "degree",
            },
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}


def write_geoparquet(layer_df: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Overwrite `path` with the layer as GeoParquet and return the data read back.

    Unreadable geometries are written as null, and their original rows are saved as Parquet to `quarantine_path` in the
    same pass. Each task writes a hidden temporary file and renames it on completion, so retries are idempotent.
    """
    spark = layer_df.sparkSession
    geometry_col = find_geometry_column(layer_df)
    if geometry_col is None:
        raise ValueError("The layer has no geometry column.")
    # GeoParquet uses null for an unknown CRS.
    crs = (
        _LON_LAT_PROJJSON
        if layer_df.schema[geometry_col].metadata.get("crs", LON_LAT) == LON_LAT
        else None
    )
    output_dir, schema = qualify_path(spark, path), to_arrow_schema(layer_df.schema)
    geometry_index = layer_df.columns.index(geometry_col)
    schema = schema.set(
        geometry_index, schema.field(geometry_index).with_nullable(True)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _PartFileWriter(output_dir, schema, geometry_col, crs)
        for batch in batches:
            summaries = summarize(batch[geometry_col])
            is_readable = pc.not_equal(summaries.field("kind"), wkb.UNREADABLE)
            writer.add(
                batch.set_column(
                    geometry_index,
                    geometry_col,
                    pc.if_else(is_readable, batch[geometry_col], None),
                ),
                summaries,
            )
            yield batch.filter(pc.and_not(batch[geometry_col].is_valid(), is_readable))
        writer.finish(TaskContext.get().partitionId())

    # An empty partitioned overwrite clears the directory without leaving a file that lacks GeoParquet metadata.
    layer_df.limit(0).withColumn("_none", lit(0)).write.option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite", partitionBy="_none")
    layer_df.mapInArrow(write_partition, layer_df.schema).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return spark.read.schema(layer_df.schema).parquet(path)


class _PartFileWriter:
    """Writes one task's part file, tracking geometry types and bounding boxes for the footer metadata."""

    def __init__(
        self, folder: str, schema: pa.Schema, geometry_col: str, crs: dict | None
    ):
        if folder.startswith("file:"):
            self.store = LocalFileSystem()
            self.folder = folder.removeprefix("file:")
        else:
            self.store, self.folder = FileSystem.from_uri(
                folder.replace("s3a://", "s3://")
            )
        self.schema = schema
        self.geometry = geometry_col
        self.crs = crs
        self.draft = f"{self.folder}/_{uuid.uuid4().hex}"
        self.writer = pq.ParquetWriter(
            self.draft, schema, filesystem=self.store, store_schema=False
        )
        self.pending: list[pa.RecordBatch] = []
        self.kinds: set[int] = set()
        self.extents: list[list[float]] = []

    def add(self, batch: pa.RecordBatch, summaries: pa.StructArray) -> None:
        self.kinds.update(pc.unique(summaries.field("kind")).to_pylist())
        bbox = [
            agg_fn(summaries.field(name)).as_py()
            for agg_fn, name in zip((pc.min, pc.min, pc.max, pc.max), BOUNDS_COLUMNS)
        ]
        if None not in bbox:
            self.extents.append(bbox)
        self.pending.append(batch.cast(self.schema))
        if (
            sum(pending_batch.nbytes for pending_batch in self.pending)
            >= ROW_GROUP_BYTES
        ):
            self._write_row_group()

    def finish(self, partition_id: int) -> None:
        self._write_row_group()
        geometry_types = sorted(
            wkb.TYPE_NAMES[type_code] for type_code in self.kinds - {wkb.UNREADABLE}
        )
        column_metadata = {
            "encoding": "WKB",
            "geometry_types": geometry_types,
            "crs": self.crs,
        }
        if self.extents:
            column_metadata["bbox"] = [
                agg_fn(values)
                for agg_fn, values in zip((min, min, max, max), zip(*self.extents))
            ]
        geo_metadata = {
            "version": "1.1.0",
            "primary_column": self.geometry,
            "columns": {self.geometry: column_metadata},
        }
        self.writer.add_key_value_metadata({"geo": json.dumps(geo_metadata)})
        self.writer.close()
        self.store.move(self.draft, f"{self.folder}/part-{partition_id:05}.parquet")

    def _write_row_group(self) -> None:
        if self.pending:
            self.writer.write_table(pa.Table.from_batches(self.pending))
        self.pending = []
