"""Streaming ingestion of register workbooks and planned-dam files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, isnull, lit, when, zeroifnull

from weirworks.functions.text import first_number
from weirworks.plans.deliveries.planned_files import extract_planned_records
from weirworks.plans.deliveries.register_books import register_entries
from weirworks.session import run_concurrently
from weirworks.sources.csv_text import parse_csv_files
from weirworks.sources.deliveries import get_rejected_rows
from weirworks.sources.workbooks import parse_workbooks
from weirworks.storage import resolve_output_folder
from weirworks.streaming.job import StreamJob, cached
from weirworks.streaming.tables import BatchTable


class RegisterWorkbookStream(StreamJob):
    """Loads each distinct workbook into `entries` exactly once, even if it is redelivered or renamed.

    Workbooks are deduplicated by the SHA-256 `digest` of their bytes. A workbook counts as loaded once it is recorded
    in `ledger`, so that table is written last.
    """

    SOURCE = "register_books"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = BatchTable(spark, f"{folder}/ledger", merge=self._per_workbook)
        self.entries = BatchTable(spark, f"{folder}/entries")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def changes(self, stream: DataFrame) -> DataFrame:
        ledger_exprs = [
            "sha2(file_bytes, 256) AS digest",
            "1L AS deliveries",
            "received_at AS first_received_at",
        ]
        return stream.selectExpr("file_id", "file_bytes", *ledger_exprs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._per_workbook(batch_df, any_value("file_bytes").alias("file_bytes"))
        ) as workbooks:
            new_df = (
                workbooks.join(self.ledger.read(), "digest", "left_anti")
                if self.ledger.exists()
                else workbooks
            )
            with cached(
                parse_workbooks(new_df.select("file_id", "digest", "file_bytes"))
            ) as parsed_df:
                self.entries.write(register_entries(parsed_df, "digest"), batch_id)
                self.quarantine.write(
                    get_rejected_rows(parsed_df).select("digest", "file_id", "problem"),
                    batch_id,
                )
            self.ledger.write(workbooks.drop("file_bytes"), batch_id)

    def result(self) -> DataFrame:
        """Return one row per workbook, with its delivery count, load status and row count in `entries`."""
        return (
            self.ledger.read()
            .join(self.entries.read().groupBy("digest").count(), "digest", "left")
            .join(self.quarantine.read().select("digest", "problem"), "digest", "left")
            .withColumn(
                "status", when(isnull("problem"), "loaded").otherwise("rejected")
            )
            .select(
                "file_id",
                "deliveries",
                "first_received_at",
                "status",
                zeroifnull("count").alias("row_count"),
            )
        )

    @staticmethod
    def _per_workbook(deliveries: DataFrame, *aggregates: Column) -> DataFrame:
        min_exprs = (
            F.min(name).alias(name) for name in ("file_id", "first_received_at")
        )
        return deliveries.groupBy("digest").agg(
            *min_exprs, F.sum("deliveries").alias("deliveries"), *aggregates
        )


class PlannedFileStream(StreamJob):
    """Appends each file's records to `records` and adds them to the running `totals` per country and stage."""

    SOURCE = "planned_files"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = BatchTable(spark, f"{folder}/records")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self.totals = BatchTable(
            spark,
            f"{folder}/totals",
            merge=self._per_country_and_stage,
            compact_every=1,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_csv_files(batch_df)) as parsed_df:
            records = extract_planned_records(parsed_df, "file_id", "received_at")
            self.records.write(records, batch_id)
            # Each file belongs to exactly one batch, so distinct file counts are also additive across batches.
            file_totals = records.groupBy("country", "stage", "file_id").agg(
                count("*").alias("planned"),
                lit(1).alias("file_count"),
                F.sum(first_number("capacity_text")).alias("planned_mw"),
                F.max("received_at").alias("last_received_at"),
            )
            run_concurrently(
                self.spark,
                lambda: self.quarantine.write(get_rejected_rows(parsed_df), batch_id),
                lambda: self.totals.write(
                    self._per_country_and_stage(file_totals), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.totals.read()

    @staticmethod
    def _per_country_and_stage(totals: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("planned", "file_count", "planned_mw")
        )
        return totals.groupBy("country", "stage").agg(
            *sum_exprs, F.max("last_received_at").alias("last_received_at")
        )


def stream_register_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest workbooks as they arrive, deduplicating by content, and return the delivery ledger."""
    return RegisterWorkbookStream(
        spark, resolve_output_folder(spark, out_dir, "stream_register_books")
    ).run(data_dir, inbox)


def stream_planned_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest planned-dam files as they arrive and return the running totals per country and stage."""
    return PlannedFileStream(
        spark, resolve_output_folder(spark, out_dir, "stream_planned_files")
    ).run(data_dir, inbox)
