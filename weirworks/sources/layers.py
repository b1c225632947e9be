"""Feature layers: Parquet tables with one WKB geometry column, grouped into datasets."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, mode, upper
from pyspark.sql.types import BinaryType

from weirworks.functions.geometry import declared_geometry_type
from weirworks.functions.values import column
from weirworks.operators.frames import union_labelled
from weirworks.session import map_concurrently
from weirworks.sources.tables import LAYERS, table_path
from weirworks.storage import list_names

LON_LAT = "EPSG:4326"
GEOMETRY_NAMES = ("shape", "geometry")


@dataclass(frozen=True)
class LayeredDataset:
    """A collection of named layers and their paths."""

    spark: SparkSession
    paths: Mapping[str, str]

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "LayeredDataset":
        """Create a dataset from the `<layer>` or `<layer>.parquet` entries in a directory."""
        return cls(
            spark,
            {
                name.removesuffix(".parquet"): f"{path}/{name}"
                for name in list_names(spark, path)
            },
        )

    @classmethod
    def of_tables(
        cls, spark: SparkSession, data_dir: str, names: Iterable[str] = LAYERS
    ) -> "LayeredDataset":
        """Create a dataset from the given raw tables in `data_dir`."""
        return cls(spark, {name: table_path(data_dir, name) for name in names})

    def resolve(self, layer_name: str | None = None) -> str:
        """Validate and return the layer name, defaulting to the first in sorted order."""
        name = min(self.paths, default=None) if layer_name is None else layer_name
        if name not in self.paths:
            raise LookupError(
                f"No layer {name!r}; the dataset has {sorted(self.paths)}."
            )
        return name

    def read(self, layer_name: str | None = None) -> DataFrame:
        return read_layer(self.spark, self.paths[self.resolve(layer_name)])

    def read_all(self) -> dict[str, DataFrame]:
        return dict(
            zip(self.paths, map_concurrently(self.spark, self.read, self.paths))
        )


def read_layer(spark: SparkSession, path: str, crs: str = LON_LAT) -> DataFrame:
    """Read a layer with its stored schema, adding `crs` to the geometry column's metadata if it is not already set."""
    layer_df = spark.read.parquet(path)
    geometry_col = find_geometry_column(layer_df)
    return (
        layer_df.withMetadata(
            geometry_col, {"crs": crs, **layer_df.schema[geometry_col].metadata}
        )
        if geometry_col
        else layer_df
    )


def find_geometry_column(layer_df: DataFrame) -> str | None:
    """Return the name of the layer's geometry column, or None if it has none."""
    for field in layer_df.schema:
        if field.dataType == BinaryType() and (
            "crs" in field.metadata or field.name.lower() in GEOMETRY_NAMES
        ):
            return field.name
    return None


def describe_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per layer with its most common geometry type, feature count, field count and CRS."""

    def describe_layer(layer_df: DataFrame) -> DataFrame:
        geometry_col = find_geometry_column(layer_df)
        geometry = column(geometry_col) if geometry_col else lit(None).cast("binary")
        return layer_df.agg(
            upper(mode(declared_geometry_type(geometry), deterministic=True)).alias(
                "geometry_type"
            ),
            count("*").alias("feature_count"),
            lit(len(layer_df.columns) - bool(geometry_col)).alias("field_count"),
            lit(geometry_col and layer_df.schema[geometry_col].metadata.get("crs"))
            .cast("string")
            .alias("crs"),
        )

    return union_labelled(
        {name: describe_layer(layer_df) for name, layer_df in layers.items()}, "layer"
    )
