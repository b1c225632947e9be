"""Batch full refresh: stage each dataset in a manifest and publish it as a database table."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from weirworks.functions.values import column
from weirworks.operators.frames import create_small_df
from weirworks.plans.ingest.manifest import (
    REGISTER_TYPES,
    DatasetSpec,
    register_manifest,
    tidy_register_manifest,
)
from weirworks.session import map_concurrently
from weirworks.sources.catalog import Database
from weirworks.sources.deliveries import SOURCE_FILE, SOURCE_ROW
from weirworks.sources.parquet import write_parquet
from weirworks.sources.snapshots import Journal, Snapshot, SnapshotTable
from weirworks.storage import list_names, resolve_output_folder

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """Result of ingesting one dataset in a run."""

    dataset: str
    status: str
    row_count: int | None = None
    staged_in_attempt: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class IngestRun:
    """A single attempt of a refresh run. All progress is persisted in the staging folder."""

    spark: SparkSession
    staging: str
    run: int
    attempt: int

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        staging_dir: str,
        manifest: Sequence[DatasetSpec],
        resume: bool,
    ) -> "IngestRun":
        """Start a new run or, with `resume`, the next attempt of the latest run."""
        commit_log = Journal(spark, f"{staging_dir}/attempts")
        previous = cls(
            spark, staging_dir, **(commit_log.last() or {"run": 0, "attempt": 0})
        )
        if not (resume and previous.run):
            run, attempt = previous.run + 1, 1
        elif all(map(previous.finished, manifest)):
            return previous
        else:
            run, attempt = previous.run, previous.attempt + 1
        commit_log.add({"run": run, "attempt": attempt})
        return cls(spark, staging_dir, run, attempt)

    def staged_table(self, spec: DatasetSpec) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.staging}/{spec.table}")

    def finished(self, spec: DatasetSpec) -> Snapshot | None:
        """Return the dataset's current snapshot if this run committed it with the same spec, otherwise None."""
        snapshot = self.staged_table(spec).current()
        return (
            snapshot
            if snapshot
            and (snapshot.notes["run"], snapshot.notes["spec"])
            == (self.run, _text(spec))
            else None
        )

    def stage(self, spec: DatasetSpec) -> Snapshot:
        """Read, clean and write a dataset, unless an earlier attempt already staged it."""
        if snapshot := self.finished(spec):
            return snapshot
        df = spec.load(self.spark, self.staging)
        return self.staged_table(spec).replace(
            df, run=self.run, attempt=self.attempt, spec=_text(spec)
        )


def ingest(
    manifest: Sequence[DatasetSpec],
    staging_dir: str,
    database: Database,
    resume: bool = False,
) -> list[IngestResult]:
    """Refresh all tables in the manifest concurrently and return one result per dataset.

    A failed dataset is reported without stopping the others. Its table keeps its previous data, because tables are only
    pointed at snapshots that this run has committed. With `resume`, an interrupted or partially failed run continues
    without restaging its completed datasets.
    """
    run = IngestRun.begin(database.spark, staging_dir, manifest, resume)

    def refresh_table(spec: DatasetSpec) -> IngestResult:
        try:
            snapshot = run.stage(spec)
            database.replace_table(spec.table, run.staged_table(spec))
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            log.error(
                "Could not refresh %s from %s. %s", spec.table, spec.path, message
            )
            return IngestResult(spec.table, "failed", error=message)
        log.info("Refreshed %s with %d rows.", spec.table, snapshot.row_count)
        return IngestResult(
            spec.table, "ok", snapshot.row_count, snapshot.notes["attempt"]
        )

    return map_concurrently(database.spark, refresh_table, manifest)


def build_ingest_report(
    results: Sequence[IngestResult], database: Database
) -> DataFrame:
    """Return the results as a DataFrame with `table_rows`, the current row count (null if the table is missing)."""
    schema = "dataset string, status string, row_count bigint, staged_in_attempt int, error string"
    existing_tables = sorted(
        {result.dataset for result in results} & set(database.table_names())
    )
    row_counts_df = database.row_counts(existing_tables).toDF("dataset", "table_rows")
    return create_small_df(database.spark, results, schema).join(
        row_counts_df, "dataset", "left"
    )


def read_staged_tables(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    """Read the latest committed snapshot of each staged table, for sessions without a shared metastore."""
    tables = {
        name: SnapshotTable(spark, f"{staging_dir}/{name}")
        for name in list_names(spark, staging_dir)
    }
    return {name: table.read() for name, table in tables.items() if table.current()}


def overnight_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the five database tables from the raw layers and workbooks, and return their row counts.

    A failed dataset has a null count even if its table still has data. The error is written to `<out_dir>/outcomes`.
    """
    folder = resolve_output_folder(spark, out_dir, "overnight_ingest")
    target_db = Database.open(spark, f"{folder}/database", database)
    results = ingest(register_manifest(data_dir), f"{folder}/staging", target_db)
    report_df = write_parquet(
        build_ingest_report(results, target_db), f"{folder}/outcomes"
    )
    return report_df.selectExpr(
        "dataset AS table_name", "if(status = 'ok', table_rows, NULL) AS row_count"
    )


def ingest_tidy_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the five tables, cleaning the register on load, and return the register's standard columns.

    Values that fail to parse are written to `<out_dir>/staging/unreadable_cells/fhred`.
    """
    folder = resolve_output_folder(spark, out_dir, "ingest_tidy_rules")
    register_df = load_database(
        spark, tidy_register_manifest(data_dir), folder, database
    ).table("fhred")
    return register_df.select(
        column(SOURCE_FILE).alias("file_id"),
        column(SOURCE_ROW).alias("sheet_row"),
        *REGISTER_TYPES,
    )


def load_database(
    spark: SparkSession,
    manifest: Sequence[DatasetSpec],
    folder: str,
    database_name: str | None = None,
) -> Database:
    """Ingest a manifest via `<folder>/staging`. If any dataset fails, raise after the others have loaded."""
    database = Database.open(spark, f"{folder}/database", database_name)
    if errors := [
        result.error
        for result in ingest(manifest, f"{folder}/staging", database)
        if result.error
    ]:
        raise RuntimeError("; ".join(errors))
    return database


def _text(spec: DatasetSpec) -> str:
    return json.dumps(asdict(spec), sort_keys=True)
