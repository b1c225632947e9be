"""Parquet tables with exactly-once micro-batch writes, whose cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from weirworks.sources.snapshots import Journal


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per micro-batch, visible once recorded in the commit log. Writes are idempotent.

    Without `merge`, rows are appended. With it, they are upserted using merge-on-read: `merge` reduces rows to one per
    key across batches. Every `compact_every` batches the table is compacted into a new generation, so readers never
    scan more than that many partitions. Earlier generations are no longer read.
    """

    spark: SparkSession
    folder: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 32

    def exists(self) -> bool:
        return self._journal.last() is not None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. If `merge` is set, `df` must already have one row per key."""
        commit = self._journal.last()
        if commit and commit["last"] >= batch_id:
            # Spark only commits streaming state for a fully consumed batch, so send a replayed batch to the noop sink.
            df.write.format("noop").mode("overwrite").save()
            return
        first_batch_id = commit["first"] if commit else batch_id
        if self.merge and batch_id - first_batch_id >= self.compact_every:
            df = self.merge(df.unionByName(self._generation(commit).drop("batch")))
            first_batch_id = batch_id
        df.write.mode("overwrite").parquet(
            f"{self.folder}/from-{first_batch_id}/batch={batch_id}"
        )
        self._journal.add(
            {"first": first_batch_id, "last": batch_id, "schema": df.schema.jsonValue()}
        )

    def read(self) -> DataFrame:
        commit = self._last_note()
        df = self._generation(commit).drop("batch")
        return self.merge(df) if self.merge and commit["first"] < commit["last"] else df

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows appended by a single batch. Only valid for tables without `merge`."""
        commit = self._last_note()
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(f"{self.folder}/from-{commit['first']}/batch={batch_id}")

    def _last_note(self) -> dict:
        commit = self._journal.last()
        if commit is None:
            raise FileNotFoundError(f"No batch has been written to {self.folder}.")
        return commit

    def _generation(self, commit: dict) -> DataFrame:
        schema = StructType.fromJson(commit["schema"]).add("batch", "long")
        df = self.spark.read.schema(schema).parquet(
            f"{self.folder}/from-{commit['first']}"
        )
        return df.filter(col("batch") <= commit["last"])

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/journal")
