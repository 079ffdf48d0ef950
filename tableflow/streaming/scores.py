"""The user-year score report kept current while question and answer rows stream in.

Both streams are tagged with their side and aggregated together per (owner, year) into
running sums and counts for each side. The aggregation state lives in Spark's state store
and is checkpointed with the stream's offsets, so a restart resumes without losing or
double-counting rows. There is no watermark: late rows, whatever their creation date,
update their group; state holds one entry per (owner, year), the size of the report itself.

Each micro-batch emits the groups it changed (``update`` mode). A ``foreachBatch`` step
appends them to a change log folder under the batch's id; a replayed batch finds its folder
already there and writes nothing, so the log is exactly once. The current report is the
latest logged version of every group, turned into report rows: one row per group with
both sides, and for groups with a NULL owner or year (which never match the other side)
one row per side present, as in :func:`tableflow.operators.scores.user_year_scores`.

The change log grows with every batch. :func:`compact_scores` writes the newest version of
every group as a snapshot; readers then scan only the newest snapshot and the batches
after it, so the cost of reading the report stays bounded by the number of groups plus the
recent changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableflow.functions import has_digit, strict_double, year_text
from tableflow.operators.scores import ANSWERS_MEAN_COL, QUESTIONS_MEAN_COL, USER_COL, YEAR_COL
from tableflow.session import exists, list_dirs, mkdirs, rename
from tableflow.sinks.batches import commit_batch, stream_id

LOG_SCHEMA = (
    "owner string, year string, q_sum double, q_n bigint, a_sum double, a_n bigint, batch_id bigint"
)


def _tagged(df: DataFrame, is_question: bool) -> DataFrame:
    return df.where(has_digit("Score")).select(
        F.col("OwnerUserId").alias("owner"),
        year_text("CreationDate").alias("year"),
        F.lit(is_question).alias("q"),
        strict_double("Score", "Score").alias("score"),
    )


def running_side_sums(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per (owner, year): sum and count of kept scores on each side (streaming or batch)."""
    q = F.col("q")
    return (
        _tagged(questions, True)
        .unionByName(_tagged(answers, False))
        .groupBy("owner", "year")
        .agg(
            F.sum(F.when(q, F.col("score"))).alias("q_sum"),
            F.count(F.when(q, F.lit(1))).alias("q_n"),
            F.sum(F.when(~q, F.col("score"))).alias("a_sum"),
            F.count(F.when(~q, F.lit(1))).alias("a_n"),
        )
    )


def _log_batch(log_dir: str, checkpoint: str):
    """Log batches; the sums live in one checkpoint, so a log serves that stream only."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        owner = f"_owner-{stream_id(spark, checkpoint)}"
        mkdirs(spark, f"{log_dir}/{owner}")
        if any(n.startswith("_owner-") and n != owner for n in list_dirs(spark, log_dir)):
            raise RuntimeError(f"{log_dir} holds the sums of another stream; use a new folder")
        commit_batch(batch, log_dir, batch_id)

    return write


def scores_stream(
    questions: DataFrame,
    answers: DataFrame,
    log_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the change log of per-group side sums current.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to process what has arrived and stop).
    """
    sums = running_side_sums(questions, answers)
    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(_log_batch(log_dir, checkpoint))
        .option("checkpointLocation", checkpoint)
        .queryName("user_year_scores_stream")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def report_from_sums(sums: DataFrame, *, with_revised: bool = False) -> DataFrame:
    """Report rows from per-group side sums (columns of :func:`running_side_sums`).

    ``with_revised`` adds the groups' ``n_revised``, 0 in rows without answers.
    """
    a_mean = F.when(F.col("a_n") > 0, F.col("a_sum") / F.col("a_n"))
    q_mean = F.when(F.col("q_n") > 0, F.col("q_sum") / F.col("q_n"))
    keyed = F.col("owner").isNotNull() & F.col("year").isNotNull()

    def row(a, q):
        return F.struct(a.cast("double").alias("a"), q.cast("double").alias("q"))

    none = F.lit(None).cast("double")
    variants = F.when(keyed, F.array(row(a_mean, q_mean))).otherwise(
        F.filter(
            F.array(
                F.when(F.col("a_n") > 0, row(a_mean, none)),
                F.when(F.col("q_n") > 0, row(none, q_mean)),
            ),
            lambda x: x.isNotNull(),
        )
    )
    revised = F.when(F.col("v.a").isNull(), 0).otherwise(F.col("n_revised")).alias("n_revised")
    more = {"n_revised": revised} if with_revised else {}
    return sums.select("owner", "year", *more, F.explode(variants).alias("v")).select(
        F.col("owner").alias(USER_COL),
        F.col("year").alias(YEAR_COL),
        F.col("v.a").alias(ANSWERS_MEAN_COL),
        F.col("v.q").alias(QUESTIONS_MEAN_COL),
        *more.values(),
    )


def _latest_snapshot(spark: SparkSession, snapshot_dir: str | None) -> int | None:
    """Batch id covered by the newest snapshot in ``snapshot_dir``, if any."""
    if not snapshot_dir or not exists(spark, snapshot_dir):
        return None
    ids = [int(n.split("=", 1)[1]) for n in list_dirs(spark, snapshot_dir) if n.startswith("upto=")]
    return max(ids) if ids else None


def latest_sums(spark: SparkSession, log_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The newest logged side sums of every group, with the batch that logged them.

    With a snapshot (see :func:`compact_scores`), only the snapshot and the batches after
    it are read; older batch folders are pruned from the scan.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(log_dir)
    upto = _latest_snapshot(spark, snapshot_dir)
    if upto is not None:
        snap = spark.read.schema(LOG_SCHEMA).parquet(f"{snapshot_dir}/upto={upto}")
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    latest = log.groupBy("owner", "year").agg(
        F.max_by(F.struct("q_sum", "q_n", "a_sum", "a_n"), F.col("batch_id")).alias("s"),
        F.max("batch_id").alias("batch_id"),
    )
    return latest.select("owner", "year", "s.*", "batch_id")


def compact_scores(spark: SparkSession, log_dir: str, snapshot_dir: str) -> int | None:
    """Write the newest version of every group as a snapshot; return the batch it covers.

    The snapshot is written under a temporary name and renamed to ``upto=<batch>``, so a
    reader sees it whole or not at all; an existing snapshot of that batch is kept.
    """
    batches = [int(n.split("=", 1)[1]) for n in list_dirs(spark, log_dir) if n.startswith("batch_id=")]
    if not batches:
        return None
    upto = max(batches)
    final = f"{snapshot_dir}/upto={upto}"
    if exists(spark, final):
        return upto
    tmp = f"{snapshot_dir}/_incoming/{upto}-{uuid.uuid4().hex}"
    latest_sums(spark, log_dir, snapshot_dir).where(F.col("batch_id") <= upto).write.mode(
        "errorifexists"
    ).parquet(tmp)
    if not rename(spark, tmp, final) and not exists(spark, final):
        raise RuntimeError(f"could not commit snapshot {upto}")
    return upto


def current_scores(spark: SparkSession, log_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The report as of the last committed micro-batch."""
    return report_from_sums(latest_sums(spark, log_dir, snapshot_dir))
