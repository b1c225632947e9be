"""Schemas and readers for the ten raw input tables, each stored in the data directory as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession

from weirworks.operators.cleaning import nan_to_null, sentinel_to_null

MONTHLY_RAIN_COLUMNS = tuple(f"pre_mm_s{month:02}" for month in range(1, 13))

SCHEMAS = {
    "barriers": (
        "dam_id bigint, dam_name string, country string, river string, hyriv_id bigint, hybas_l12 bigint,"
        " year_dam int, dam_hgt_m double, cap_mcm double, dis_avg_ls bigint, power_mw double, main_use string,"
        " orig_src string, comments string, shape binary"
    ),
    "reservoirs": "dam_id bigint, res_name string, shape binary",
    "reaches": (
        "objectid bigint, reach_id bigint, bas_id bigint, river_name string, country string, length_km double,"
        " dis_av_cms double, volume_tcm double, csi double, shape binary"
    ),
    "river_network": (
        "hyriv_id bigint, next_down bigint, hybas_l12 bigint, length_km double, catch_skm double, dis_m3_pyr double,"
        " ele_mt_cav int, slp_dg_cav int, for_pc_cse int, crp_pc_cse int, urb_pc_cse int, shape binary"
    ),
    "basins": (
        "hybas_id bigint, next_down bigint, pfaf_id string, sub_area double, ele_mt_sav int, tmp_dc_syr int,"
        f" for_pc_sse int, crp_pc_sse int, pop_ct_ssu double, {', '.join(f'{month} int' for month in MONTHLY_RAIN_COLUMNS)},"
        " shape binary"
    ),
    "register_books": "file_id bigint, file_name string, received_at timestamp, file_bytes binary",
    "register_rows": (
        "row_id bigint, dam_name string, country string, river string, year_built string, dam_height string,"
        " capacity string, dam_status string, last_update string"
    ),
    "planned_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
    "planned_dams": (
        "row_id bigint, dam_name string, country string, capacity_mw double, lon double, lat double, stage string,"
        " start_year int"
    ),
    "barrier_edits": (
        "edit_id bigint, dam_id bigint, edit_kind string, edited_at timestamp, received_at timestamp, dam_name string,"
        " country string, hyriv_id bigint, year_dam int, cap_mcm double, dis_avg_ls bigint"
    ),
}

# Tables with a geometry column, and columns where -99 is a valid value rather than a null sentinel.
LAYERS = ("barriers", "reservoirs", "reaches", "river_network", "basins")
ELEVATION_COLUMNS = ("ele_mt_cav", "ele_mt_sav")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema and no cleaning. Use `layers.read_layer` to keep undeclared columns."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_dams(
    spark: SparkSession, data_dir: str, *columns: str, where: Column | None = None
) -> DataFrame:
    """Read the given columns of the barriers table (all by default), normalizing missing attributes to null.

    Filters on cleaned columns cannot be pushed down to the Parquet scan, so `where` is applied both before and after
    cleaning. The predicate must reject nulls.
    """
    raw_df = read_table(spark, data_dir, "barriers").select(*(columns or ["*"]))
    return (
        clean_dam_attributes(raw_df)
        if where is None
        else clean_dam_attributes(raw_df.filter(where)).filter(where)
    )


def read_reaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored reaches, renaming the key to `hyriv_id` to match the other tables and replacing NaN with null."""
    return nan_to_null(
        read_table(spark, data_dir, "reaches").withColumnRenamed("reach_id", "hyriv_id")
    )


def read_key(spark: SparkSession, data_dir: str, qualified_key: str) -> DataFrame:
    """Read a key column given as "table.column". Treat -99 as null only in `barriers` and `reservoirs`."""
    table_name, col_name = qualified_key.split(".")
    keys_df = read_table(spark, data_dir, table_name).select(col_name)
    return (
        sentinel_to_null(keys_df)
        if table_name in ("barriers", "reservoirs")
        else keys_df
    )


def clean_dam_attributes(df: DataFrame) -> DataFrame:
    """Replace -99, "-99" and NaN with null in barriers or barrier edits, leaving `dam_id` and `edit_id` unchanged."""
    return nan_to_null(sentinel_to_null(df, keep=("dam_id", "edit_id")))
