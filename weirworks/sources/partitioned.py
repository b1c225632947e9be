"""A table partitioned by a string column, so that each partition can be read or overwritten independently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    md5,
    regexp_replace,
    substring,
)
from pyspark.sql.types import StructType

PARTITION_COLUMN = "folder"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the column `by`.

    Free text is unsafe in directory names: file systems may ignore case or alter accents, and Spark reads "007" back
    as 7. Partition directories therefore use an ASCII slug and a hash, and the original value stays in the data files.
    """

    spark: SparkSession
    path: str
    by: str

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "static")

    def reload(self, value: str | None, df: DataFrame) -> None:
        """Overwrite the partition for `value` with the matching rows of `df`, leaving other partitions unchanged."""
        partition_df = df.filter(col(self.by).eqNullSafe(value))
        if not self._write(partition_df, "dynamic"):
            # Dynamic overwrite skips partitions with no incoming rows, so clear this one explicitly.
            encoded_value = (
                self.spark.range(1)
                .select(_encode_partition_value(lit(value)))
                .first()[0]
            )
            partition_df.write.mode("overwrite").parquet(
                f"{self.path}/{PARTITION_COLUMN}={encoded_value}"
            )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows. `schema` is required for an empty table, which has no files to infer it from."""
        return self._scan(schema).drop(PARTITION_COLUMN)

    def read_value(
        self, value: str | None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows for `value`, scanning only its partition."""
        return (
            self._scan(schema)
            .filter(col(PARTITION_COLUMN) == _encode_partition_value(lit(value)))
            .drop(PARTITION_COLUMN)
        )

    def _scan(self, schema: StructType | None) -> DataFrame:
        reader = (
            self.spark.read.schema(
                StructType([*schema]).add(PARTITION_COLUMN, "string")
            )
            if schema
            else self.spark.read
        )
        return reader.parquet(self.path)

    def _write(self, df: DataFrame, overwrite_mode: str) -> int:
        # Rebalancing writes each small partition as one file and splits skewed partitions across tasks.
        rebalanced_df = df.withColumn(
            PARTITION_COLUMN, _encode_partition_value(col(self.by))
        ).hint("rebalance", PARTITION_COLUMN)
        observation = Observation()
        writer = rebalanced_df.observe(
            observation, count("*").alias("rows")
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            PARTITION_COLUMN
        ).parquet(self.path)
        return observation.get["rows"]


def _encode_partition_value(value: Column) -> Column:
    text = value.cast("string")
    slug = substring(lower(regexp_replace(text, "[^A-Za-z0-9]+", "")), 1, 40)
    return coalesce(concat(slug, lit("_"), md5(text)), lit("none"))
