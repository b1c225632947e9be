"""Base class and helpers for streaming jobs: checkpoint recovery, file sources and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    percentile_approx,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from weirworks.sources.snapshots import SnapshotTable
from weirworks.sources.tables import SCHEMAS, read_table
from weirworks.storage import create_folder, scratch_scope

# Maximum micro-batch input size per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 512 << 20

# By default, Spark skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables in one folder, which also holds its checkpoint and state.

    Late data is never dropped, so there are no watermarks and state grows with the number of distinct keys. State is
    partitioned by key, and `start_session` configures RocksDB to store it off-heap.
    """

    # Name of the raw table that defines the stream's schema.
    SOURCE: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def stored_once(self, name: str, df: DataFrame) -> DataFrame:
        """Return a snapshot of `df`, written to the job's folder on the first start and reused on restarts."""
        table = SnapshotTable(self.spark, f"{self.folder}/{name}")
        if table.current() is None:
            table.replace(df)
        return table.read()

    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Must be idempotent, since the same batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last stored batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(batch_df, batch_id)

        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def files_in(self, inbox: str) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files arriving in `inbox`."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[self.SOURCE])
        return reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
        ).parquet(inbox)

    def catch_up(self, inbox: str) -> None:
        """Process all new files in `inbox`, then stop."""
        self.start(self.files_in(inbox), availableNow=True).awaitTermination()

    def backfill(self, archive: DataFrame, periods: int = 3) -> None:
        """Replay an archive into `<folder>/inbox` in arrival order, one period at a time.

        The query is stopped and restarted halfway through, so a backfill also verifies checkpoint recovery.
        """
        inbox = create_folder(self.spark, f"{self.folder}/inbox")
        arrival = zeroifnull(unix_micros("received_at"))
        bounds = archive.agg(
            percentile_approx(arrival, [n / periods for n in range(1, periods + 1)])
        ).first()[0]
        intervals = list(
            pairwise([-(2**63), *(bounds or [0] * periods)[:-1], 2**63 - 1])
        )
        for run_intervals in (intervals[: periods // 2], intervals[periods // 2 :]):
            query = self.start(self.files_in(inbox))
            try:
                for start, end in run_intervals:
                    archive.filter(arrival.between(start + 1, end)).write.mode(
                        "append"
                    ).parquet(inbox)
                    query.processAllAvailable()
            finally:
                query.stop()

    def run(self, data_dir: str, inbox: str | None) -> DataFrame:
        """Process new files in `inbox` if given, otherwise backfill from the raw table, and return the result."""
        if inbox:
            self.catch_up(inbox)
        else:
            self.backfill(read_table(self.spark, data_dir, self.SOURCE))
        return self.result()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    `dropDuplicates` would send all copies of a row to one task, whereas partial aggregation combines them before the
    shuffle. `current_timestamp` is constant within a micro-batch, so a row is new if its min and max timestamps match.
    """
    grouped = stream.withColumn("_seen_at", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg(expr("min(_seen_at) = max(_seen_at) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the block, so writing it to several tables does not recompute it."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
