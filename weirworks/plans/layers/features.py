"""Jobs that read, audit and export feature layers and their geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    sort_array,
    when,
)

from weirworks.functions import wkb
from weirworks.functions.geometry import (
    declared_geometry_type,
    is_valid_lon_lat,
    shape_summary,
    shape_to_wkt,
)
from weirworks.operators.frames import union_labelled
from weirworks.session import map_concurrently
from weirworks.sources.geoparquet import write_geoparquet
from weirworks.sources.layers import LayeredDataset, describe_layers
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import LAYERS, read_table
from weirworks.storage import materialize, resolve_output_folder

# Maps each layer of the dam dataset to its feature name column.
DAM_LAYER_NAME_COLUMNS = {"barriers": "dam_name", "reservoirs": "res_name"}


def scan_layer(
    spark: SparkSession,
    data_dir: str,
    layers: tuple[str | None, ...] = (None, "reservoirs"),
) -> DataFrame:
    """Read raw layers of the dam dataset with their geometries. A None entry selects the default layer."""
    dataset = LayeredDataset.of_tables(spark, data_dir, DAM_LAYER_NAME_COLUMNS)
    features_by_layer = {
        name: dataset.read(name).select(
            "dam_id", col(DAM_LAYER_NAME_COLUMNS[name]).alias("feature_name"), "shape"
        )
        for name in map(dataset.resolve, layers)
    }
    return union_labelled(features_by_layer, "layer")


def list_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each layer's geometry type, feature count, field count and coordinate reference system."""
    return describe_layers(LayeredDataset.of_tables(spark, data_dir).read_all())


def geometry_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feature's geometry to well-known text (WKT), the format used in CSV exports."""
    return _read_all_geometries(spark, data_dir).select(
        "layer", "feature_id", shape_to_wkt("shape").alias("wkt")
    )


def geometry_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each layer's geometries by status: missing, unreadable, empty, out of range, degenerate or ok.

    Invalid features are written to `<out_dir>/faulty_features` so they can be repaired before spatial processing.
    """
    summary = col("summary")
    status = (
        when(isnull("shape"), "missing")
        .when(summary["kind"] == wkb.UNREADABLE, "unreadable")
        .when(summary["points"] == 0, "empty")
        .when(
            ~(
                is_valid_lon_lat(summary["min_x"], summary["min_y"])
                & is_valid_lon_lat(summary["max_x"], summary["max_y"])
            ),
            "out_of_range",
        )
        .when(summary["degenerate"], "degenerate")
        .otherwise("ok")
    )
    audited_df = materialize(
        _read_all_geometries(spark, data_dir)
        .withColumn("summary", shape_summary("shape"))
        .select("layer", "feature_id", status.alias("status"), "summary.points")
    )
    invalid_df = audited_df.filter(col("status") != "ok").drop("points")
    write_parquet(
        invalid_df,
        f"{resolve_output_folder(spark, out_dir, 'geometry_audit')}/faulty_features",
    )
    return audited_df.groupBy("layer", "status").agg(
        count("*").alias("features"), F.sum("points").alias("points")
    )


def export_geoparquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each layer to `<out_dir>/<layer>` as GeoParquet, and report the output's geometry types and bounding box.

    Features with unreadable geometry are exported without it and quarantined intact in `<out_dir>/quarantine/<layer>`.
    """
    folder = resolve_output_folder(spark, out_dir, "export_geoparquet")
    dataset = LayeredDataset.of_tables(spark, data_dir)

    def export_layer(name: str) -> DataFrame:
        exported_df = write_geoparquet(
            dataset.read(name), f"{folder}/{name}", f"{folder}/quarantine/{name}"
        )
        return exported_df.select(
            declared_geometry_type("shape").alias("type"),
            shape_summary("shape").alias("extent"),
        ).agg(
            count("*").alias("feature_count"),
            count_if(isnull("type")).alias("shapeless"),
            array_join(sort_array(collect_set("type")), ",").alias("geometry_types"),
            F.min("extent.min_x").alias("min_lon"),
            F.min("extent.min_y").alias("min_lat"),
            F.max("extent.max_x").alias("max_lon"),
            F.max("extent.max_y").alias("max_lat"),
        )

    return union_labelled(
        dict(zip(LAYERS, map_concurrently(spark, export_layer, LAYERS))), "layer"
    )


def _read_all_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = {name: read_table(spark, data_dir, name) for name in LAYERS}
    geometries_by_layer = {
        name: df.select(df[0].alias("feature_id"), "shape")
        for name, df in layers.items()
    }
    return union_labelled(geometries_by_layer, "layer")
