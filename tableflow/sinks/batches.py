"""Exactly-once appends of micro-batches to a folder, keyed by stream and batch id.

A streaming ``foreachBatch`` step may run again for the same batch after a restart. Each
batch is written under a temporary hidden name and renamed to ``stream=<id>/batch_id=<id>``; a batch
whose folder already exists is skipped, so a replay adds nothing, while a stream with a new
checkpoint, whose batches count from 0 again, adds its rows. Readers of the folder
(``spark.read.parquet``) skip the hidden temporary folders, and a cut-off attempt leaves
only such a hidden folder behind.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableflow.session import exists, mkdirs, read_text, rename
from tableflow.sinks.tables import Warehouse, table_exists


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a started stream keeps in its checkpoint across restarts."""
    return json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]


def commit_batch(df: DataFrame, folder: str, batch_id: int, stream: str | None = None) -> bool:
    """Append ``df`` as one batch of ``stream``; False when it was already there.

    Without ``stream`` the folder belongs to a single stream for good.
    """
    spark = df.sparkSession
    parent = f"{folder}/stream={stream}" if stream else folder
    final = f"{parent}/batch_id={batch_id}"
    if exists(spark, final):
        return False
    tmp = f"{folder}/_incoming/{batch_id}-{uuid.uuid4().hex}"
    mkdirs(spark, parent)
    df.write.mode("errorifexists").parquet(tmp)
    if not rename(spark, tmp, final) and not exists(spark, final):
        raise RuntimeError(f"could not commit batch {batch_id} of {folder}")
    return True


class BatchTable:
    """A catalog table that holds the batches that streams have committed to its folder."""

    def __init__(self, spark: SparkSession, wh: Warehouse, name: str, schema: StructType):
        self.spark, self.name = spark, wh.table(name)
        self.folder = f"{wh.root}/{name}/batches"
        mkdirs(spark, self.folder)
        if not table_exists(spark, wh, name):
            spark.catalog.createTable(
                self.name, self.folder, "parquet", schema, recursiveFileLookup="true"
            )

    def append(self, df: DataFrame, batch_id: int, checkpoint: str) -> None:
        """Append one batch of the stream that keeps its progress in ``checkpoint``, once.

        Readers list the table's files when they next use it. Refreshing the table would list
        them all here, after every batch, however few it added.
        """
        commit_batch(df, self.folder, batch_id, stream_id(self.spark, checkpoint))
        # Spark forgets the files that it knows of a table when the table is altered.
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('last_batch' = '{batch_id}')")
        self.spark.catalog.refreshByPath(self.folder)
