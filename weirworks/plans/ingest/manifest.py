"""Ingest manifests that define the database's source datasets, their readers and their cleaning rules."""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from weirworks.functions.text import (
    first_number,
    parse_date,
    parse_decimal,
    parse_integer,
)
from weirworks.operators import cleaning
from weirworks.sources.csv_files import read_csv
from weirworks.sources.csv_text import parse_csv_files
from weirworks.sources.deliveries import (
    SOURCE_FILE,
    SOURCE_ROW,
    load_as_table,
    read_deliveries,
)
from weirworks.sources.layers import LayeredDataset, read_layer
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import table_path
from weirworks.sources.workbooks import parse_workbooks
from weirworks.storage import read_text

# Names of the internal folders that an ingest creates alongside the tables.
RESERVED_NAMES = ("attempts", "deliveries", "unreadable_cells")

# Types read as strings from files whose headers may differ. The source is a path, glob or table with one file per row.
DELIVERED_TYPES = ("xlsx", "mixed_csv", "xlsx_table", "csv_table")

# Maps each supported column type to the parser for its trimmed string values.
TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "int": lambda text: parse_integer(text, "int"),
    "bigint": lambda text: parse_integer(text, "bigint"),
    "double": parse_decimal,
    "number_with_unit": first_number,
    "date": parse_date,
}

REGISTER_TYPES = {
    "dam_name": "string",
    "country": "string",
    "river": "string",
    "year": "int",
    "height_m": "number_with_unit",
    "res_capacity": "number_with_unit",
    "status": "string",
    "last_update": "date",
}


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for loading one raw dataset into a table.

    Attributes:
        name: Target table name, case-insensitive.
        path: Path to the source dataset.
        type: A key of READERS.
        layer: Layer to read from a multi-layer dataset. Defaults to the first by name.
        clear_sentinels: Whether to replace the sentinel values -99 and "-99" with null.
        keep_sentinels_in: Normalized names of columns in which -99 is a valid value.
        renames: Mapping from normalized column names to new names, used to align join keys.
        text_columns: Columns to cast to string regardless of their content.
        csv_options: Extra `read_csv` arguments for the "csv" type, such as `schema` or `sep`.
        name_style: "simple" lowercases names and replaces spaces with underscores; "snake" gives unique snake_case names.
        column_types: Mapping from normalized, renamed columns to keys of TYPE_PARSERS. Values that fail to parse become
            null, and declared columns missing from the dataset are added as null.
    """

    name: str
    path: str
    type: str = "parquet"
    layer: str | None = None
    clear_sentinels: bool = False
    keep_sentinels_in: Sequence[str] = ()
    renames: Mapping[str, str] = field(default_factory=dict)
    text_columns: Sequence[str] = ()
    csv_options: Mapping[str, str | bool] = field(default_factory=dict)
    name_style: str = "simple"
    column_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # The name is used for a folder that gets overwritten, so guard against path traversal and reserved names.
        if (
            not re.fullmatch("[a-z][a-z0-9_]*", self.table)
            or self.table in RESERVED_NAMES
        ):
            raise ValueError(f"{self.name!r} cannot be the name of a table.")
        if self.name_style not in ("simple", "snake") or not set(
            self.column_types.values()
        ) <= set(TYPE_PARSERS):
            raise ValueError(
                f"{self.name} needs the name style simple or snake, and types from {list(TYPE_PARSERS)}."
            )

    @property
    def table(self) -> str:
        return self.name.lower()

    @property
    def is_parquet(self) -> bool:
        return self.type in ("parquet", "layers")

    def read(self, spark: SparkSession, work_dir: str) -> DataFrame:
        """Read the raw dataset. Rejected files and records are quarantined under `<work_dir>/deliveries/<table>`."""
        if self.type not in READERS:
            raise ValueError(
                f"Unknown dataset type {self.type!r}; use one of {sorted(READERS)}."
            )
        return READERS[self.type](spark, self, f"{work_dir}/deliveries/{self.table}")

    def load(self, spark: SparkSession, work_dir: str) -> DataFrame:
        """Read the dataset, normalize column names and missing values, and apply its rules. Cleaning drops no rows.

        Non-null values that fail to parse as their declared type are written to `<work_dir>/unreadable_cells/<table>`,
        identified by source file and row, or by the row's first column if the dataset has no lineage columns.
        """
        df = self.read(spark, work_dir)
        lineage_cols = [SOURCE_FILE, SOURCE_ROW] if self.type in DELIVERED_TYPES else []
        if not lineage_cols:
            df = (
                cleaning.snake_case_columns(df)
                if self.name_style == "snake"
                else cleaning.clean_names(df)
            )
        df = cleaning.rename_columns(cleaning.nan_to_null(df), self.renames)
        sentinel_exempt_cols = [
            *lineage_cols,
            *(self.renames.get(name, name) for name in self.keep_sentinels_in),
        ]

        def nullify_sentinels(input_df: DataFrame) -> DataFrame:
            return (
                cleaning.sentinel_to_null(input_df, keep=sentinel_exempt_cols)
                if self.clear_sentinels
                else input_df
            )

        if parsers := {
            name: TYPE_PARSERS[type_name]
            for name, type_name in self.column_types.items()
        }:
            trimmed_df = nullify_sentinels(
                cleaning.cast_to_trimmed_string(df, list(parsers))
            )
            parse_errors_df = cleaning.unreadable_cells(
                trimmed_df, lineage_cols or df.columns[:1], parsers
            )
            write_parquet(parse_errors_df, f"{work_dir}/unreadable_cells/{self.table}")
            df = cleaning.parse_text_columns(trimmed_df, parsers)
        return cleaning.cast_to_string(
            nullify_sentinels(df),
            [name for name in self.text_columns if name in df.columns],
        )


def _read_delivered(spark: SparkSession, spec: DatasetSpec, folder: str) -> DataFrame:
    files_df = (
        spark.read.parquet(spec.path)
        if spec.type.endswith("_table")
        else read_deliveries(spark, spec.path)
    )
    if spec.type == "mixed_csv":
        files_df = files_df.withColumn("csv_text", col("file_bytes").cast("string"))
    parse = parse_workbooks if spec.type.startswith("xlsx") else parse_csv_files
    return load_as_table(parse(files_df, snake_case=spec.name_style == "snake"), folder)


READERS: dict[str, Callable[[SparkSession, DatasetSpec, str], DataFrame]] = {
    # A single Parquet table, or a folder with one table per layer.
    "parquet": lambda spark, spec, _: read_layer(spark, spec.path),
    "layers": lambda spark, spec, _: LayeredDataset.in_folder(spark, spec.path).read(
        spec.layer
    ),
    # CSV files that share a header, read with schema inference.
    "csv": lambda spark, spec, _: read_csv(spark, spec.path, **spec.csv_options),
    **dict.fromkeys(DELIVERED_TYPES, _read_delivered),
}


def load_manifest(spark: SparkSession, path: str) -> list[DatasetSpec]:
    """Load a manifest from a JSON array of objects with `DatasetSpec` fields."""
    manifest = [DatasetSpec(**entry) for entry in json.loads(read_text(spark, path))]
    if len({spec.table for spec in manifest}) < len(manifest):
        raise ValueError(f"{path} names a table twice.")
    return manifest


def layer_manifest(data_dir: str) -> list[DatasetSpec]:
    """Return the manifest for the four layers, sourced from the raw tables in `data_dir`."""
    return [
        DatasetSpec("gdw", table_path(data_dir, "barriers"), clear_sentinels=True),
        DatasetSpec("basinatlas", table_path(data_dir, "basins")),
        DatasetSpec("riveratlas", table_path(data_dir, "river_network")),
        DatasetSpec(
            "ffr", table_path(data_dir, "reaches"), renames={"reach_id": "hyriv_id"}
        ),
    ]


def register_manifest(data_dir: str) -> list[DatasetSpec]:
    """Return the manifest for the four layers plus the register workbooks."""
    register_spec = DatasetSpec(
        "fhred",
        table_path(data_dir, "register_books"),
        "xlsx_table",
        text_columns=["dam_name"],
    )
    return [*layer_manifest(data_dir), register_spec]


def tidy_register_manifest(data_dir: str) -> list[DatasetSpec]:
    """Return `register_manifest` with snake_case names, typed columns and sentinel replacement for the register."""
    *layer_specs, register_spec = register_manifest(data_dir)
    return [
        *layer_specs,
        replace(
            register_spec,
            name_style="snake",
            clear_sentinels=True,
            column_types=REGISTER_TYPES,
        ),
    ]


def planned_manifest(data_dir: str) -> list[DatasetSpec]:
    """Return the manifest for the four layers plus the planned-dam CSV files."""
    planned_spec = DatasetSpec(
        "fhred",
        table_path(data_dir, "planned_files"),
        "csv_table",
        text_columns=["dam_name"],
    )
    return [*layer_manifest(data_dir), planned_spec]
