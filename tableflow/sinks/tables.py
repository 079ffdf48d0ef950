"""Catalog tables that are replaced whole, SQL results stored as tables, and staging tables.

A table replace never leaves readers with a partial or missing table:

1. the new rows are written as Parquet into a fresh version folder of the table;
2. only after that write has committed is the catalog entry pointed at the new folder
   (``CREATE TABLE ... LOCATION`` when missing, ``ALTER TABLE ... SET LOCATION`` otherwise).

If the write fails - a record that does not fit the schema, a score that is not a number,
a lost job - the catalog still points at the previous version and its rows stay readable.
Re-running a job writes an identical new version, so a second run leaves the same rows.
When the column list changes, the entry is dropped and created again, which leaves a short
moment without the table; a replace with the same columns is a single catalog update.

Older version folders are kept: they belong to earlier runs and serve readers that planned
against them. Removing them is an operator's choice, outside these jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableflow.session import exists, remove_own, run_id


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose table versions live under ``root``."""

    database: str
    root: str

    def table(self, name: str) -> str:
        """The quoted, qualified name of table ``name``."""
        return f"{_quote(self.database)}.{_quote(name)}"


def open_warehouse(spark: SparkSession, database: str, root: str) -> Warehouse:
    """Create ``database`` (located under ``root``) when missing and return its handle."""
    root = root.rstrip("/")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{root}/_catalog'"
    )
    return Warehouse(database, root)


def table_exists(spark: SparkSession, wh: Warehouse, name: str) -> bool:
    """Whether table ``name`` exists in the warehouse's database."""
    return spark.catalog.tableExists(wh.table(name))


def _same_columns(a, b) -> bool:
    return [(f.name.lower(), f.dataType) for f in a.fields] == [
        (f.name.lower(), f.dataType) for f in b.fields
    ]


def replace_table(spark: SparkSession, df: DataFrame, wh: Warehouse, name: str) -> str:
    """Replace all rows of table ``name`` with ``df``, creating the table when missing.

    Returns the folder of the new version. On failure the previous version stays in place
    and the partial new folder is removed.
    """
    version = f"{wh.root}/{name}/v-{run_id()}"
    try:
        df.write.mode("errorifexists").parquet(version)
    except Exception:
        if exists(spark, version):
            remove_own(spark, version)
        raise
    qualified = wh.table(name)
    if not table_exists(spark, wh, name):
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{version}'")
        return version
    new_schema = spark.read.parquet(version).schema
    if _same_columns(spark.table(qualified).schema, new_schema):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.sql(f"DROP TABLE {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{version}'")
    return version


def sql_to_table(
    spark: SparkSession,
    sql: str,
    wh: Warehouse,
    target: str,
    args: dict | None = None,
    tables: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Run Spark SQL text (with optional named parameters) and replace ``target`` with it.

    ``tables`` are the data that the text names in braces, such as ``{questions}``.

    Returns the target table as stored.
    """
    result = spark.sql(sql, args=args, **(tables or {}))
    replace_table(spark, result, wh, target)
    return spark.table(wh.table(target))


@contextmanager
def staging_table(
    spark: SparkSession, df: DataFrame, wh: Warehouse, label: str = "stage"
) -> Iterator[str]:
    """Store ``df`` in a managed table unique to this run; drop it on exit, even on error.

    Yields the qualified table name. The table is managed, so dropping it also removes the
    files this run wrote for it.
    """
    name = f"{label}_{run_id()}".replace("-", "_")
    qualified = wh.table(name)
    try:
        df.write.mode("errorifexists").saveAsTable(qualified)
        yield qualified
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")

