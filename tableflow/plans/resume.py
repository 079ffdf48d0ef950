"""The warehouse ELT run with a journal, so that a run that was killed is carried on.

Each finished step is written down with a digest of everything it depended on. The next run
with the same arguments takes over the steps whose digests still hold and does the others. A
changed input file changes the digest of its load and, through it, of all that follows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableflow.operators.scores import user_year_scores
from tableflow.plans.jobs import ELT_TABLES
from tableflow.session import exists, file_version
from tableflow.sinks.csv import export_csv_file
from tableflow.sinks.delivery import FolderTransport, deliver
from tableflow.sinks.tables import Warehouse, replace_table, table_exists
from tableflow.sources.csv import read_csv
from tableflow.sources.objects import list_objects

_ENTRY = "step string, run int, n_items bigint, inputs string, place string"


def _digest(*parts) -> str:
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


class Journal:
    """Finished steps of one job over all its runs, kept in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.run = 1 + max((e["run"] for e in self.entries().collect()), default=0)
        self._write("start", 0, "", "")

    def entries(self) -> DataFrame:
        if not exists(self.spark, self.folder):
            return self.spark.createDataFrame([], _ENTRY)
        return self.spark.read.schema(_ENTRY).parquet(self.folder)

    def steps(self) -> DataFrame:
        """The last entry of every step: step, run and n_items."""
        last = F.max_by(F.struct("run", "n_items", "inputs", "place"), "run").alias("last")
        return self.entries().where("step <> 'start'").groupBy("step").agg(last).select("step", "last.*")

    def place_of(self, step: str, inputs: str) -> str | None:
        """Where the finished step left its result, or None if it is to be done (again)."""
        row = self.steps().where((F.col("step") == step) & (F.col("inputs") == inputs)).first()
        return row["place"] if row else None

    def finish(self, step: str, n_items: int, inputs: str, place: str) -> None:
        self._write(step, n_items, inputs, place)

    def _write(self, *entry) -> None:
        row = (entry[0], self.run, *entry[1:])
        self.spark.createDataFrame([row], _ENTRY).coalesce(1).write.mode("append").parquet(self.folder)


def job_key(bucket: str, wh: Warehouse, transport: FolderTransport, *settings) -> str:
    """A short name for the job with these arguments, equal in all its runs."""
    return _digest(bucket, wh.database, wh.root, transport.remote, *settings)[:16]


def resumable_elt(
    spark: SparkSession,
    bucket: str,
    schemas: dict[str, T.StructType],
    wh: Warehouse,
    transport: FolderTransport,
    receipts_dir: str,
    *,
    tables: tuple[str, ...] = ELT_TABLES,
    data_prefix: str = "data",
    export_name: str = "final_grouped.csv",
    sql: str | None = None,
    on_step: Callable[[str], None] = lambda _: None,
) -> DataFrame:
    """Load, query, export and deliver like :func:`tableflow.plans.jobs.warehouse_elt`, resuming.

    Returns the journal: step ('load <table>', 'query', 'export', 'deliver'), the number of the
    run that finished it, and n_items, the rows or files that it gave. The journal lies in the
    warehouse's folder. A file counts as changed when its length or modification time differs.

    The staging table and the hidden folder of a half-written export bear the job's key, so a
    later run drops the one and takes over the other. Two runs of one job must not overlap.
    """
    key = job_key(bucket, wh, transport, receipts_dir, tables, data_prefix, export_name, sql)
    journal = Journal(spark, f"{wh.root}/_journal/{key}")
    loads = []
    for table in tables:
        path = f"{bucket}/{data_prefix}/{table}.csv"
        inputs = _digest(table, file_version(spark, path), schemas[table].json())
        place = journal.place_of(f"load {table}", inputs)
        if place is None:
            on_step(f"load {table}")
            place = replace_table(spark, read_csv(spark, path, schemas[table]), wh, table)
            journal.finish(f"load {table}", spark.table(wh.table(table)).count(), inputs, place)
        elif not table_exists(spark, wh, table):
            # The catalog went with the killed process; the loaded rows are still there.
            spark.sql(f"CREATE TABLE {wh.table(table)} USING parquet LOCATION '{place}'")
        loads.append(place)

    queried = _digest("query", loads, sql)
    export_path = f"{bucket}/{data_prefix}/{export_name}"
    exported = journal.place_of("export", queried)
    if exported is None or not exists(spark, export_path):
        staged = journal.place_of("query", queried)
        if staged is None or not table_exists(spark, wh, staged):
            _drop_staging(spark, wh, key)
            on_step("query")
            loaded = {t: spark.table(wh.table(t)) for t in tables}
            result = spark.sql(sql, **loaded) if sql else user_year_scores(loaded["Questions"], loaded["Answers"])
            staged = f"stage_{key}_{journal.run}"
            result.write.saveAsTable(wh.table(staged))
            journal.finish("query", spark.table(wh.table(staged)).count(), queried, staged)
        on_step("export")
        result = spark.table(wh.table(staged))
        export_csv_file(spark, result, export_path, attempt=key)
        journal.finish("export", read_csv(spark, export_path, result.schema).count(), queried, export_path)
    _drop_staging(spark, wh, key)

    delivered = _digest("deliver", queried, file_version(spark, export_path))
    if journal.place_of("deliver", delivered) is None:
        on_step("deliver")
        objects = list_objects(spark, bucket, prefix=data_prefix)
        place = f"{receipts_dir}/run-{journal.run}"
        n_files = deliver(spark, objects, transport, place, prefix=data_prefix).count()
        if not n_files:
            raise RuntimeError(f"no object under {bucket}/{data_prefix} was delivered")
        journal.finish("deliver", n_files, delivered, place)
    return journal.steps().select("step", "run", "n_items")


def _drop_staging(spark: SparkSession, wh: Warehouse, key: str) -> None:
    """Drop the staging tables of this job, those of killed runs included."""
    for table in spark.catalog.listTables(wh.database, f"stage_{key}_*"):
        spark.sql(f"DROP TABLE {wh.table(table.name)}")
