"""Streaming jobs for the dam layer's corrections feed, where edits can arrive late, duplicated and out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from weirworks.functions.values import MICROS_PER_DAY, utc_date
from weirworks.operators.frames import union_all, union_labelled
from weirworks.operators.joins import lookup, semi_join
from weirworks.operators.ordering import latest_per_key
from weirworks.plans.changes import edits
from weirworks.plans.dams.flagship import aggregate_reach_scores, top_by_discharge
from weirworks.plans.dams.impact import average_reach_scores
from weirworks.session import run_concurrently
from weirworks.sources.snapshots import SnapshotTable
from weirworks.sources.tables import read_dams, read_reaches
from weirworks.storage import resolve_output_folder
from weirworks.streaming.job import StreamJob, deduplicate_stream
from weirworks.streaming.tables import BatchTable


class EditedDamStream(StreamJob):
    """Upserts the latest state of each edited dam into `dams`, enriched with the connectivity of its reach.

    Each batch is staged in `log` and read back, because Spark disables adaptive query execution for plans derived
    directly from a stateful stream, so a skewed partition (a reach with many dams) would not be split. The streaming
    state holds only the IDs of the edits seen. Reach scores are snapshotted when the job first starts.
    """

    SOURCE = "barrier_edits"
    VALUES = ("dam_name", "hyriv_id", "cap_mcm")

    def __init__(self, spark: SparkSession, folder: str, reaches: DataFrame):
        super().__init__(spark, folder)
        self.scores = self.stored_once(
            "scores", average_reach_scores(reaches).select("hyriv_id", "avg_csi")
        )
        self.log = BatchTable(spark, f"{folder}/log")
        self.dams = BatchTable(spark, f"{folder}/dams", merge=self._per_dam)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def changes(self, stream: DataFrame) -> DataFrame:
        valid_df = edits.get_valid_edits(stream).select(
            "dam_id", *edits.EDIT_ORDER, "edit_kind", *self.VALUES
        )
        new_ids = deduplicate_stream(valid_df.select("edit_id"))
        return union_labelled(
            {"invalid": edits.invalid_edits(stream), "valid": valid_df, "new": new_ids},
            "entry",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.write(batch_df, batch_id)
        log_df = self.log.read_batch(batch_id)
        new_edits = (
            log_df.filter("entry = 'valid'")
            .distinct()
            .join(log_df.filter("entry = 'new'"), "edit_id", "semi")
        )
        states = new_edits.selectExpr(
            "dam_id",
            *edits.EDIT_ORDER,
            "1L AS edits",
            "edit_kind = 'delete' AS is_deleted",
            *(
                f"if(edit_kind = 'upsert', {name}, NULL) AS {name}"
                for name in self.VALUES
            ),
        )
        scored_df = lookup(
            self._per_dam(states),
            semi_join(self.scores, states, "hyriv_id"),
            "hyriv_id",
        )
        run_concurrently(
            self.spark,
            lambda: self.dams.write(scored_df, batch_id),
            lambda: self.quarantine.write(
                log_df.filter("entry = 'invalid'").drop("entry"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        state_exprs = ["edits", "edit_id AS last_edit_id", "is_deleted"]
        return self.dams.read().selectExpr(
            "dam_id", *state_exprs, *self.VALUES, "avg_csi"
        )

    @staticmethod
    def _per_dam(states: DataFrame) -> DataFrame:
        return latest_per_key(
            states, ["dam_id"], edits.EDIT_ORDER, edits=F.sum("edits")
        )


class EditActivityStream(StreamJob):
    """Maintains counts of edits, duplicate deliveries, dams and late edits per UTC day and edit kind in `days`."""

    SOURCE = "barrier_edits"
    KEYS = ("edit_day", "edit_kind")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = BatchTable(
            spark, f"{folder}/days", merge=self._per_day, compact_every=1
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        """Emit all deliveries, plus edit and dam IDs deduplicated per day and kind, so batch counts are additive."""
        deliveries = stream.filter("edited_at IS NOT NULL").withColumn(
            "edit_day", utc_date("edited_at")
        )
        is_late = (
            f"unix_micros(received_at) - unix_micros(edited_at) > {MICROS_PER_DAY}"
        )
        ids_df = deliveries.selectExpr(
            *self.KEYS,
            f"stack(2, 'edit', edit_id, {is_late}, 'dam', dam_id, false) AS (sighted, id, is_late)",
        )
        return union_all(
            [
                deduplicate_stream(ids_df.filter("id IS NOT NULL")),
                deliveries.select(*self.KEYS),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.groupBy(*self.KEYS).agg(
            expr("count_if(sighted = 'edit') AS edits"),
            expr("count_if(sighted IS NULL) - count_if(sighted = 'edit') AS repeats"),
            expr("count_if(sighted = 'dam') AS dams"),
            expr("count_if(is_late) AS late_edits"),
        )
        self.days.write(batch_counts, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()

    def _per_day(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.KEYS).agg(
            *(F.sum(name).alias(name) for name in counts.drop(*self.KEYS).columns)
        )


class TopDamsStream(StreamJob):
    """Publishes the connectivity of a country's top k dams by discharge to `answer` after every batch.

    The streaming state holds the latest edit per dam, and each batch emits it only for the dams that batch affects.
    These edits are upserted into `home_dams`, the country's dams with their reach scores as of the job's first start.
    A maximum cannot be retracted when its dam is deleted or moved, so the top k is recomputed from that table.
    """

    SOURCE = "barrier_edits"
    VALUES = ("dam_name", "country", "hyriv_id", "dis_avg_ls")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dams: DataFrame,
        reaches: DataFrame,
        country: str,
        k: int,
    ):
        super().__init__(spark, folder)
        self.is_at_home = col("country") == country
        self.k = k
        self.original_dams = dams.filter(self.is_at_home).select("dam_id", *self.VALUES)
        self.totals = self.stored_once("totals", aggregate_reach_scores(reaches))
        self.log = BatchTable(spark, f"{folder}/log")
        self.home_dams = BatchTable(spark, f"{folder}/home_dams", merge=self._per_dam)
        self.answer = SnapshotTable(spark, f"{folder}/answer")

    def changes(self, stream: DataFrame) -> DataFrame:
        return edits.get_latest_edits(edits.get_valid_edits(stream))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.write(batch_df, batch_id)
        edits_df = self.log.read_batch(batch_id)
        upserts = edits_df.filter(
            self.is_at_home & (col("edit_kind") == "upsert")
        ).select("dam_id", *self.VALUES)
        if self.home_dams.exists():
            # A dam that is deleted or leaves the country gets a tombstone (no scores) that supersedes its earlier rows.
            matched_ids = (
                self.home_dams.read()
                .select("dam_id")
                .join(edits_df, "dam_id", "left_semi")
            )
            additional_rows = matched_ids.join(upserts, "dam_id", "left_anti")
        else:
            additional_rows = self.original_dams.join(edits_df, "dam_id", "left_anti")
        updates = union_all([upserts, additional_rows])
        scored_df = lookup(
            updates, semi_join(self.totals, updates, "hyriv_id"), "hyriv_id"
        )
        self.home_dams.write(
            scored_df.withColumn("since_batch", lit(batch_id).cast("long")), batch_id
        )
        self.answer.replace(
            top_by_discharge(self.home_dams.read().filter("reach_rows > 0"), self.k),
            batch_id=batch_id,
        )

    @staticmethod
    def _per_dam(states: DataFrame) -> DataFrame:
        return latest_per_key(states, ["dam_id"], ["since_batch"])

    def result(self) -> DataFrame:
        return self.answer.read()


def stream_barrier_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Process the corrections feed and return the latest state of each edited dam, with its reach's connectivity."""
    folder = resolve_output_folder(spark, out_dir, "stream_barrier_upsert")
    return EditedDamStream(spark, folder, read_reaches(spark, data_dir)).run(
        data_dir, inbox
    )


def stream_edit_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Process the corrections feed and return daily counts for monitoring stalls, duplicates and late arrivals."""
    return EditActivityStream(
        spark, resolve_output_folder(spark, out_dir, "stream_edit_activity")
    ).run(data_dir, inbox)


def stream_top_dams_connectivity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    country: str = "Turkey",
    k: int = 5,
) -> DataFrame:
    """Process the corrections feed and return the connectivity of a country's current top k dams by discharge."""
    folder = resolve_output_folder(spark, out_dir, "stream_top_dams_connectivity")
    dams = read_dams(spark, data_dir, where=col("country") == country)
    return TopDamsStream(
        spark, folder, dams, read_reaches(spark, data_dir), country, k
    ).run(data_dir, inbox)
