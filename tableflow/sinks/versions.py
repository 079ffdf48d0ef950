"""Tables of current rows by key, kept as a log of changes: each batch adds new versions.

A batch writes only the rows it changed, once, under its own number (see
:func:`tableflow.sinks.batches.commit_batch`). The current rows are the latest version of each
key. Every ``SNAPSHOT_EVERY`` batches they are written out together, so that readers need only
the newest snapshot and the few batches after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableflow.session import exists, list_dirs
from tableflow.sinks.batches import commit_batch

SNAPSHOT_EVERY = 20


@dataclass(frozen=True)
class VersionedTable:
    """Rows of ``schema`` below ``folder``, one current version for each value of ``keys``."""

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...]

    def _numbers(self, kind: str) -> list[int]:
        if not exists(self.spark, f"{self.folder}/{kind}"):
            return []
        names = list_dirs(self.spark, f"{self.folder}/{kind}")
        return [int(n.partition("=")[2]) for n in names if n.startswith("batch_id=")]

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The current rows as they were before a batch, or as they are now."""
        def earlier(kind: str) -> list[int]:
            return [n for n in self._numbers(kind) if batch_id is None or n < batch_id]

        upto = max(earlier("snapshots"), default=None)
        paths = [f"{self.folder}/changes/batch_id={n}" for n in earlier("changes") if upto is None or n > upto]
        if upto is not None:
            paths.append(f"{self.folder}/snapshots/batch_id={upto}")
        columns = T.StructType.fromDDL(self.schema)
        if not paths:
            return self.spark.createDataFrame([], columns)
        versions = self.spark.read.schema(T.StructType([*columns, T.StructField("version", T.LongType())])).parquet(*paths)
        others = [c for c in columns.names if c not in self.keys]
        latest = F.max_by(F.struct(*others), F.col("version")).alias("row")
        return versions.groupBy(*self.keys).agg(latest).select(*self.keys, "row.*").select(*columns.names)

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the current versions of their keys; a repeated batch changes nothing."""
        numbered = rows.withColumn("version", F.lit(batch_id).cast("long"))
        commit_batch(numbered, f"{self.folder}/changes", batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0 and batch_id >= 0:
            now = self.before(batch_id + 1).withColumn("version", F.lit(batch_id).cast("long"))
            commit_batch(now, f"{self.folder}/snapshots", batch_id)
