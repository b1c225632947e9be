"""A versioned Parquet table that is replaced atomically, so the previous snapshot stays readable if a job fails."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirworks.sources.parquet import write_and_count
from weirworks.storage import exists, write_text_atomically, read_text


@dataclass(frozen=True)
class Journal:
    """A directory of atomically written JSON entries, numbered from 0. The latest entry is the current state."""

    spark: SparkSession
    folder: str

    def last(self) -> dict[str, Any] | None:
        count = self._count()
        return (
            json.loads(read_text(self.spark, self._location(count - 1)))
            if count
            else None
        )

    def add(self, entry: dict[str, Any]) -> None:
        write_text_atomically(
            self.spark, self._location(self._count()), json.dumps(entry)
        )

    def _count(self) -> int:
        """Count entries by binary search, since streams add one per batch and listing would keep getting slower."""

        def is_missing(index: int) -> bool:
            return not exists(self.spark, self._location(index))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def _location(self, index: int) -> str:
        return f"{self.folder}/{index:012}.json"


@dataclass(frozen=True)
class Snapshot:
    """A committed table version, with custom metadata from its writer in `notes`."""

    version: int
    row_count: int
    schema: dict[str, Any]
    notes: dict[str, Any]


@dataclass(frozen=True)
class SnapshotTable:
    """A table with one directory per version and a commit log that tracks the current snapshot.

    Each version is written to its own directory before being committed, so it can be derived from the current version
    and a failed write leaves the table unchanged. Committed versions are immutable, so existing references stay valid.
    The table's owner is responsible for deleting old versions. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def current(self) -> Snapshot | None:
        entry = self._journal.last()
        return Snapshot(**entry) if entry else None

    def next_version(self) -> int:
        current = self.current()
        return current.version + 1 if current else 1

    def location(self, version: int) -> str:
        return f"{self.folder}/version-{version}"

    def read(self) -> DataFrame:
        snapshot = self.current()
        if snapshot is None:
            raise FileNotFoundError(f"No table has been stored in {self.folder}.")
        return self.spark.read.schema(StructType.fromJson(snapshot.schema)).parquet(
            self.location(snapshot.version)
        )

    def replace(
        self, df: DataFrame, expected_rows: int | None = None, **metadata: Any
    ) -> Snapshot:
        """Commit `df` as a new snapshot. Raise without committing if `expected_rows` is set and does not match."""
        version = self.next_version()
        row_count = write_and_count(df, self.location(version))
        if expected_rows not in (None, row_count):
            raise ValueError(
                f"{self.folder} was not replaced: expected {expected_rows} rows, got {row_count}."
            )
        snapshot = Snapshot(version, row_count, df.schema.jsonValue(), metadata)
        self._journal.add(asdict(snapshot))
        return snapshot

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/journal")
