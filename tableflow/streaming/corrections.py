"""The user-year score report kept right while corrected answer scores stream in.

The report is stored as sums and counts per (owner, year). A correction takes the answer's old
score out of its group's sum and adds the new one, so a batch reads the answers that it
corrects and rewrites only the groups that change. Which correction each answer has is stored
too: an older one that arrives late changes nothing.

All tables take a batch's rows under its number. A batch that is run again after a stop starts
from the same earlier batches and finds its rows written, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableflow.functions import has_digit, strict_double, year_text
from tableflow.operators.scores import split_updates
from tableflow.sinks.batches import commit_batch
from tableflow.sinks.versions import VersionedTable
from tableflow.streaming.scores import report_from_sums, running_side_sums

GROUPS = "owner string, year string, q_sum double, q_n bigint, a_sum double, a_n bigint, n_revised bigint"
APPLIED = "AnswerId bigint, ExportedAt timestamp, UpdateId bigint, Score string"


class CorrectedScores:
    """The report of ``questions`` and ``answers`` with all corrections so far, below ``folder``."""

    def __init__(self, questions: DataFrame, answers: DataFrame, folder: str):
        spark = answers.sparkSession
        self.answers, self.folder = answers, folder
        self.groups = VersionedTable(spark, f"{folder}/groups", GROUPS, ("owner", "year"))
        self.applied = VersionedTable(spark, f"{folder}/applied", APPLIED, ("AnswerId",))
        first = running_side_sums(questions, answers).withColumn("n_revised", F.lit(0).cast("long"))
        self.groups.commit(first, -1)

    def correct(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one batch of score updates; unusable ones go to the quarantine table."""
        usable, unusable = split_updates(updates, self.answers)
        commit_batch(unusable, f"{self.folder}/quarantine", batch_id)
        age = F.struct("ExportedAt", "UpdateId")
        newest = usable.groupBy("AnswerId").agg(F.max_by(F.struct("ExportedAt", "UpdateId", "Score"), age).alias("new"))
        earlier = self.applied.before(batch_id).select("AnswerId", F.struct("ExportedAt", "UpdateId", "Score").alias("old"))
        later = F.struct("new.ExportedAt", "new.UpdateId") > F.struct("old.ExportedAt", "old.UpdateId")
        newer = newest.join(earlier, "AnswerId", "left").where(F.col("old").isNull() | later)
        self.applied.commit(newer.select("AnswerId", "new.*"), batch_id)
        self.groups.commit(self._changed_groups(newer, batch_id), batch_id)

    def _changed_groups(self, newer: DataFrame, batch_id: int) -> DataFrame:
        own = F.when(has_digit("Score"), strict_double("Score", "Score"))
        corrected = newer.withColumnRenamed("AnswerId", "Id")
        rows = self.answers.join(corrected, "Id").select(
            F.col("OwnerUserId").alias("owner"),
            year_text("CreationDate").alias("year"),
            own.alias("own"),
            F.when(F.col("old").isNull(), own).otherwise(F.col("old.Score").cast("double")).alias("was"),
            F.col("new.Score").cast("double").alias("now"),
        )
        own, was, now = (F.col(c) for c in ("own", "was", "now"))
        changes = rows.where(~was.eqNullSafe(now)).groupBy("owner", "year").agg(
            F.sum(now - F.coalesce(was, F.lit(0.0))).alias("sum"),
            F.count_if(was.isNull()).alias("n"),
            (F.count_if(~own.eqNullSafe(now)) - F.count_if(~own.eqNullSafe(was))).alias("revised"),
        )
        groups = self.groups.before(batch_id).alias("g")
        same = changes["owner"].eqNullSafe(F.col("g.owner")) & changes["year"].eqNullSafe(F.col("g.year"))

        def plus(column: str, change: str):
            return (F.coalesce(f"g.{column}", F.lit(0)) + F.col(change)).alias(column)

        return changes.join(groups, same, "left").select(
            changes["owner"],
            changes["year"],
            "g.q_sum",
            F.coalesce("g.q_n", F.lit(0)).cast("long").alias("q_n"),
            plus("a_sum", "sum"),
            plus("a_n", "n"),
            plus("n_revised", "revised"),
        )

    def report(self) -> DataFrame:
        """The user-year report as of the last batch, with the number of revised answer rows."""
        return report_from_sums(self.groups.before(), with_revised=True)

    def quarantine(self) -> DataFrame:
        """Updates so far that name no answer or hold no number."""
        return self.answers.sparkSession.read.parquet(f"{self.folder}/quarantine")

    def follow(self, updates: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start a stream that applies ``updates`` and keeps its progress in ``checkpoint``.

        The batches of one stream only belong in ``folder``.
        """
        writer = updates.writeStream.foreachBatch(self.correct).option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.queryName("user_year_scores_corrected").start()
