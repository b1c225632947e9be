"""Manage tables in Spark's catalog so that users can query them with `spark.sql`."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from weirworks.functions.values import quoted
from weirworks.operators.frames import create_small_df, union_labelled
from weirworks.sources.snapshots import SnapshotTable
from weirworks.storage import qualify_path

STAGING_TABLE_PREFIX = "_next_"


@dataclass(frozen=True)
class Database:
    """A database in the session catalog."""

    spark: SparkSession
    name: str

    @classmethod
    def open(
        cls, spark: SparkSession, location: str | None = None, name: str | None = None
    ) -> "Database":
        """Get or create a database. `name` defaults to a unique name and `location` to the warehouse directory."""
        name = name or f"dams_{uuid.uuid4().hex}"
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(name)}"
        if location:
            spark.sql(
                f"{statement} LOCATION :folder",
                {"folder": qualify_path(spark, location)},
            )
        else:
            spark.sql(statement)
        return cls(spark, name)

    def table(self, table_name: str) -> DataFrame:
        return self.spark.table(self._full_name(table_name))

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row["tableName"] for row in table_rows if not row["isTemporary"])

    def create_table(self, table_name: str, df: DataFrame) -> None:
        """Save `df` as a new table. If the table already exists, raise and leave it unchanged."""
        df.write.format("parquet").mode("errorifexists").saveAsTable(
            self._full_name(table_name)
        )

    def replace_table(self, table_name: str, staged_table: SnapshotTable) -> None:
        """Create or replace an external table over the current snapshot of `staged_table`, without copying data.

        An external table with the same schema is updated in a single step. Otherwise the old table is dropped only
        after its replacement has been created.
        """
        snapshot = staged_table.current()
        full_name = self._full_name(table_name)
        schema = StructType.fromJson(snapshot.schema).toNullable()
        location = qualify_path(self.spark, staged_table.location(snapshot.version))
        catalog = self.spark.catalog
        if not catalog.tableExists(full_name):
            catalog.createTable(full_name, location, "parquet", schema)
        elif (
            catalog.getTable(full_name).tableType == "EXTERNAL"
            and self.table(table_name).schema == schema
        ):
            self.spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION :folder", {"folder": location}
            )
        else:
            staging_name = self._full_name(f"{STAGING_TABLE_PREFIX}{table_name}")
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
            catalog.createTable(staging_name, location, "parquet", schema)
            self.spark.sql(f"DROP TABLE {full_name}")
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {full_name}")

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Return the given tables (all by default), keyed by name."""
        return {
            name: self.table(name)
            for name in (self.table_names() if names is None else names)
        }

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return the row count of each of the given tables (all by default)."""
        return count_table_rows(self.spark, self.tables(names))

    def _full_name(self, table_name: str) -> str:
        return f"{quoted(self.name)}.{quoted(table_name)}"


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the columns of each table with their position, data type and nullability."""
    column_rows = [
        (name, position, field.name, field.dataType.simpleString(), field.nullable)
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "table_name string, column_no int, column_name string, data_type string, is_nullable boolean"
    return create_small_df(spark, column_rows, schema)


def count_table_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each table in a single job."""
    if not tables:
        return create_small_df(spark, [], "table_name string, row_count bigint")
    count_dfs = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled(count_dfs, "table_name")
